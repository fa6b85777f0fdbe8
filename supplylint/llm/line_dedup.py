"""Removal of line runs that repeat earlier ones, by winnowing.

A window of two slides over the hashes of a text's lines and selects the smaller one, so
every run of two lines or more holds a selected line.  Only selected lines are looked up
across the corpus; where one occurs again, the match is extended to both sides."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import IS_SPACE, cut, flat, prefix_hash, range_hash, slices, spans
from supplylint.session import ship_library

#: Two lines in a row count as a run, and so does a single line of so many words or more:
#: short stock lines stay.
LONG_WORDS = 10
#: Scripts without spaces write whole sentences as one word, so a line also counts as
#: having a word for each so many bytes.
_WORD_BYTES = 12

_LAST = (1 << 63) - 1


def line_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' lines that are not blank, whether each is long, and how many
    come before each text."""
    data, offsets = flat(column)
    starts, ends, bounds = spans(data != 10, offsets)
    seen = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    full = seen[ends] > seen[starts]
    before = np.concatenate([[0], np.cumsum(full)])
    starts, ends = starts[full], ends[full]
    words = np.searchsorted(spans(~IS_SPACE[data], offsets)[0], np.stack([starts, ends]))
    long = np.maximum(words[1] - words[0], (seen[ends] - seen[starts]) // _WORD_BYTES) >= LONG_WORDS
    return range_hash(prefix_hash(data), starts, ends).view(np.int64), long, before[bounds]


def winnowed(lines: np.ndarray, long: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines stand for their text: in every window of two, the one with the smaller
    hash (of equals, the first), and every long line.

    Returns the numbers of these lines, and whether a window that selects each one goes
    on to the line before it and to the line after it.  What a window selects depends on
    its own lines alone, so equal pairs of lines select the same one everywhere."""
    n = len(lines)
    within = np.ones(n, bool)
    within[bounds[bounds > 0] - 1] = False  # no window begins with a text's last line
    first = np.ones(n, bool)
    first[:-1] = lines[:-1] <= lines[1:]
    after, before = within & first, np.zeros(n, bool)
    before[1:] = (within & ~first)[:-1]
    chosen = np.flatnonzero(before | after | long)
    return chosen, before[chosen], after[chosen]


def _spots(docs: DataFrame) -> DataFrame:
    """Per text: its key (doc_id, hash of the text), and the selected lines with their
    places and the neighbours that a match may extend to."""
    fields = [("line", pa.int64()), ("at", pa.int32()), ("before", pa.int64()), ("after", pa.int64()), ("long", pa.bool_())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, long, bounds = line_hashes(part.column("text"))
            chosen, before, after = winnowed(hashes, long, bounds)
            at = chosen - np.repeat(bounds[:-1], np.diff(np.searchsorted(chosen, bounds)))
            values = [
                pa.array(hashes[chosen]), pa.array(at, pa.int32()), pa.array(hashes[chosen - 1], mask=~before),
                pa.array(hashes[np.minimum(chosen + 1, len(hashes) - 1)], mask=~after), pa.array(long[chosen]),
            ]
            picked = pa.StructArray.from_arrays(values, fields=[pa.field(*f) for f in fields])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(chosen, bounds), pa.int32()), picked)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("hash"), lists], ["id", "hash", "picked"])

    text = F.col("text").cast("string")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    return keyed.mapInArrow(run, "id long, hash long, picked array<struct<line: long, at: int, before: long, after: long, long: boolean>>")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Line runs that repeat an earlier run, per text: (id, hash, runs), where a run is
    [first line, line after the last], counted over lines that are not blank.

    Selected lines that occur once end the search for their windows.  The places of all
    others are joined and extended to the line before and the line after; a match that
    an earlier place (in the order of doc_id and line) has too is a run, and longer runs
    are several that overlap."""
    table = cut(_spots(docs).dropDuplicates(["id", "hash"]))
    places = table.select("id", "hash", F.inline("picked"))
    shared = places.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").drop("n")

    def match(start: int, end: int, *lines: str) -> Column:
        place = F.col("at")
        return F.struct(F.xxhash64(*lines).alias("print"), (place + start).alias("start"), (place + end).alias("end"))

    extended = F.array(
        F.when(F.col("before").isNotNull(), match(-1, 1, "before", "line")),
        F.when(F.col("after").isNotNull(), match(0, 2, "line", "after")),
        F.when(F.col("long"), match(0, 1, "line")),
    )
    spots = places.join(cut(shared), "line").select("id", "hash", F.explode(extended).alias("m")).where("m IS NOT NULL").select("id", "hash", "m.*")
    first = spots.groupBy("print").agg(F.min(F.struct("id", "hash", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written out first, so that the join can split a run that very many texts share.
    later = spots.join(cut(first), "print").where("struct(id, hash, start) <> first")
    return later.groupBy("id", "hash").agg(F.collect_list(F.array("start", "end")).alias("runs"))


def without_runs(text: str, runs: list[list[int]]) -> str:
    """The text without the lines of these runs; blank lines inside a run go with it."""
    lines, kept, number = text.split("\n"), [], 0
    inside = np.zeros(len(lines) + 2, np.int64)
    for a, b in runs:
        inside[a] += 1
        inside[b] -= 1
    gone = np.cumsum(inside) > 0
    through = np.zeros(len(lines) + 2, np.int64)  # runs that hold both line n - 1 and line n
    for a, b in runs:
        through[a + 1] += 1
        through[b] -= 1
    through = np.cumsum(through) > 0
    for line in lines:
        if line.strip(" \t\r\v\f"):
            if not gone[number]:
                kept.append(line)
            number += 1
        elif not through[number]:
            kept.append(line)
    return "\n".join(kept)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete from every text the line runs that occur earlier, in a text with a
    smaller doc_id or further up in the same text.

    ``docs`` needs doc_id and text.  Returns all rows and columns, with ``text``
    shortened (an exact copy with two lines or more, or a long one, becomes empty), ``n_chars``
    recounted if it exists, and ``lines_removed`` added.  Null texts stay null, a null
    doc_id comes last, rows that repeat a doc_id and text are treated as one text, and
    a name clash with ``lines_removed`` is resolved in favour of the new column."""
    ship_library(docs.sparkSession)
    docs = docs.drop("lines_removed").withColumn("text", F.col("text").cast("string"))
    runs = cut(repeated_runs(docs)).select(F.col("id").alias("__id"), F.col("hash").alias("__hash"), F.col("runs").alias("__runs"))
    joined = docs.join(
        runs,
        (F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST)) == runs["__id"]) & (F.xxhash64(docs["text"]) == runs["__hash"]),
        "left",
    ).drop("__id", "__hash")

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names = part.schema.names
            texts, counts = [], []
            for text, own in zip(part.column("text").to_pylist(), part.column("__runs").to_pylist(), strict=True):
                marked = {i for a, b in own or [] for i in range(a, b)}
                texts.append(without_runs(text, own) if own else text)
                counts.append(len(marked))
            columns = [pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(names, part.columns, strict=True) if n != "__runs"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*(n for n in names if n != "__runs"), "lines_removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = joined.select(*(F.col(f"`{n}`") for n in docs.columns), "__runs").mapInArrow(shorten, f"{schema}, lines_removed long")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
