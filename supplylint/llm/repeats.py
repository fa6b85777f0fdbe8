"""Removal of long byte strings that earlier documents contain.

All strings of ``LENGTH`` bytes are compared across the corpus, although only a small
part of the text ever moves.  Each such string is known by the least hash among its short
grams, which neighbouring strings mostly share, so a text falls into segments that start
at a few per cent of its bytes.  A first pass finds the hashes that occur in more than one
document; a second one sends the segments with such a hash to the task that compares them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import cut, flat, prefix_hash, range_hash, slices
from supplylint.session import ship_library

LENGTH = 50
_GRAM = 20  # sixteen plus fifteen grams of this length fill one string
#: Bits of the filter between the two passes.  If more hashes repeat than it can tell
#: apart, more segments are compared; the result stays the same.
FILTER_BITS = 1 << 28
_LAST = (1 << 63) - 1
_FOUND = ["part", "ids", "hashes", "sizes", "pairs"]


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start positions whose strings share their least gram hash: first start,
    number of starts, hash and text number."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none
    at = np.arange(len(data) - _GRAM + 1)
    least = range_hash(prefix_hash(data), at, at + _GRAM)
    for step in (1, 2, 4, 8, 15):
        least = np.minimum(least[:-step], least[step:])
    valid = np.zeros(len(least) + 1, np.int32)  # strings that end within their text
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= LENGTH)
    np.add.at(valid, offsets[long], 1)
    np.add.at(valid, offsets[long + 1] - LENGTH + 1, -1)
    valid = np.cumsum(valid[:-1]) > 0
    fresh = np.concatenate([[True], (least[1:] != least[:-1]) | ~valid[:-1]])
    fresh[offsets[long]] = True
    first = np.flatnonzero(fresh & valid)
    stops = np.flatnonzero(np.concatenate([fresh | ~valid, [True]]))
    count = stops[np.searchsorted(stops, first, side="right")] - first
    return first, count, least[first], np.searchsorted(offsets, first, side="right") - 1


def _split(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that a hash belongs to, and 32 bits that tell it from others there."""
    return (hashes % np.uint64(parts)).astype(np.int64), (hashes // np.uint64(parts)).astype(np.uint32)


def _strings(counts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of the segments that lie end to end in ``data``."""
    size = counts.astype(np.int64) + LENGTH - 1
    begin = np.arange(counts.sum()) + np.repeat(np.cumsum(size) - size - np.cumsum(counts) + counts, counts)
    return range_hash(prefix_hash(data), begin, begin + LENGTH)


def _by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return ((p, order[a:b]) for p, a, b in zip(range(parts), cuts, cuts[1:], strict=False) if b > a)


def _batch(names: list[str], values: Iterable) -> pa.RecordBatch:
    """One row of integers (64 bits) and binary values."""
    return pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64()) for v in values], names)


def _copied(data: np.ndarray, first: np.ndarray, count: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Segments whose whole content a document with a smaller id also has in this slice.
    All their strings are repeats, so of many copies of a passage few have to move."""
    content = range_hash(prefix_hash(data), first, first + count + LENGTH - 1)
    order = np.lexsort([owner, content])
    fresh = np.flatnonzero(np.concatenate([[True], content[order][1:] != content[order][:-1]])[: len(order)])
    out = np.zeros(len(order), bool)
    out[order] = owner[order] > np.repeat(owner[order][fresh], np.diff(np.append(fresh, len(order))))
    return out


def _late(strings: np.ndarray, owner: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Whether each string also starts in a document with a smaller id than its own.
    Strings are compared in sixteen shares by their first bits, to hold few at a time."""
    out = np.zeros(len(strings), bool)
    share = (strings >> np.uint64(60)).astype(np.uint8)
    for s in range(16):
        own = np.flatnonzero(share == s)
        if len(own):
            own = own[np.argsort(strings[own])]
            values, ids = strings[own], owner[segment[own]]
            runs = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            out[own] = ids > np.repeat(np.minimum.reduceat(ids, runs), np.diff(np.append(runs, len(own))))
    return out


def _spans(parts: int, ids: np.ndarray, keys: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The found spans, packed in one row for each part that puts texts together."""
    for p, own in _by_part((keys[text].astype(np.uint64) % np.uint64(parts)).astype(np.int64), parts):
        own = own[np.argsort(text[own], kind="stable")]
        texts, sizes = np.unique(text[own], return_counts=True)
        arrays = ids[texts], keys[texts], sizes.astype(np.int32), np.stack([start[own], end[own]], 1).astype(np.int32)
        yield _batch(_FOUND, (p, *(x.tobytes() for x in arrays)))


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with all its spans."""
    rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns[1:]), strict=True)]
    if rows:
        ids, keys, sizes, pairs = (np.frombuffer(b"".join(r[i] for r in rows), k) for i, k in enumerate((np.int64, np.int64, np.int32, np.int64)))
        order = np.lexsort([keys, ids])
        ids, keys = ids[order], keys[order]
        first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]))
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        sizes = sizes[order].astype(np.int64)
        ends = np.cumsum(sizes)
        pairs = pairs[np.arange(ends[-1]) + np.repeat(before[order] - ends + sizes, sizes)]
        offsets = np.append((ends - sizes)[first], ends[-1])
        for a in range(0, len(first), 10_000):
            packed = [pairs[x:y].tobytes() for x, y in zip(offsets[a : a + 10_000], offsets[a + 1 : a + 10_001], strict=False)]
            own = first[a : a + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(keys[own]), pa.array(packed, pa.binary())], ["id", "hash", "spans"])


def _repeated(docs: DataFrame, parts: int) -> np.ndarray:
    """A filter, [part, bits], that holds all hashes that occur in several documents."""
    width = FILTER_BITS // parts // 8 * 8

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, limit=3 << 20):
            data, offsets = flat(piece.column("text"))
            _, _, hashes, text = segments(data, offsets)
            order = np.lexsort([text, hashes])
            hashes, text = hashes[order], text[order]
            if not len(hashes):
                continue
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            last = np.append(first[1:], len(hashes)) - 1
            several = text[first] != text[last]
            part, rest = _split(hashes[first], parts)
            for p, own in _by_part(part, parts):
                yield _batch(["part", "once", "several"], (p, rest[own][~several[own]].tobytes(), rest[own][several[own]].tobytes()))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[list, list]] = {}
        for b in batches:
            for p, once, several in zip(*(c.to_pylist() for c in b.columns), strict=True):
                held = seen.setdefault(p, ([], []))
                held[0].append(once)
                held[1].append(several)
        for p, (once, several) in seen.items():
            sure = np.unique(np.frombuffer(b"".join(several), np.uint32))
            values = np.sort(np.concatenate([np.frombuffer(b"".join(once), np.uint32), sure]))
            found = np.concatenate([values[1:][values[1:] == values[:-1]], sure])
            bits = np.zeros(width, bool)
            bits[found % width] = True
            yield _batch(["part", "bits"], (p, np.packbits(bits).tobytes()))

    out = np.zeros((parts, width // 8), np.uint8)
    blocks = docs.select("text").mapInArrow(collect, "part long, once binary, several binary").repartitionById(parts, F.col("part").cast("int"))
    for row in blocks.mapInArrow(compare, "part long, bits binary").toLocalIterator():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Per text (id, hash): the starts and ends of strings that begin in a document with
    a smaller id, as packed 32-bit integers.  ``docs`` has id, hash and text."""
    spark = docs.sparkSession
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = spark.sparkContext.broadcast(_repeated(docs, parts))  # FILTER_BITS at most
    names = ["part", "ids", "hashes", "text", "at", "counts", "bytes"]

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for piece in slices(batches, limit=3 << 20):
            data, offsets = flat(piece.column("text"))
            first, count, hashes, text = segments(data, offsets)
            part, rest = _split(hashes, parts)
            bit = rest % (known.shape[1] * 8)
            wanted = np.flatnonzero(known[part, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
            ids, keys = (piece.column(c).to_numpy() for c in ("id", "hash"))
            again = _copied(data, first[wanted], count[wanted], ids[text[wanted]])
            done = wanted[again]
            wanted = wanted[~again]
            # what needs no comparison goes to any part, without its bytes
            shares = [(int(keys[text[done[0]]]) % parts, done)] if len(done) else []
            for p, own in [*((p, wanted[own]) for p, own in _by_part(part[wanted], parts)), *shares]:
                size = count[own] + LENGTH - 1
                ends = np.cumsum(size)
                where = np.arange(ends[-1]) + np.repeat(first[own] - ends + size, size) if own is not done else []
                texts, number = np.unique(text[own], return_inverse=True)
                arrays = ids[texts], keys[texts], number.astype(np.int32), first[own] - offsets[text[own]], count[own].astype(np.int32), data[where] if len(where) else b""
                yield _batch(names, (p, *(a if isinstance(a, bytes) else a.tobytes() for a in arrays)))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for b in batches:
            for p, *values in zip(*(c.to_pylist() for c in b.columns), strict=True):
                ids, keys, text, at, counts = (np.frombuffer(v, k) for v, k in zip(values, (np.int64, np.int64, np.int32, np.int64, np.int32), strict=False))
                if values[5]:
                    held.setdefault(p, []).append((ids, keys, text, at, counts, values[5]))
                else:
                    yield from _spans(parts, ids, keys, text, at, at + counts + LENGTH - 1)
        while held:
            rows = held.popitem()[1]
            ids, keys, _, at, counts = (np.concatenate([r[i] for r in rows]) for i in range(5))
            before = np.cumsum([0, *(len(r[0]) for r in rows)])
            text = np.concatenate([r[2] + b for r, b in zip(rows, before, strict=False)])
            segment = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            late = _late(np.concatenate([_strings(r[4], np.frombuffer(r[5], np.uint8)) for r in rows]), ids[text], segment)
            # neighbouring starts within a segment form one span
            fresh = np.concatenate([[True], segment[1:] != segment[:-1], [True]])
            opens = np.flatnonzero(late & (fresh[:-1] | ~np.concatenate([[False], late[:-1]])))
            closes = np.flatnonzero(late & (fresh[1:] | ~np.concatenate([late[1:], [False]])))
            own = segment[opens]
            shift = at[own] - (np.cumsum(counts, dtype=np.int64) - counts)[own]
            yield from _spans(parts, ids, keys, text[own], opens + shift, closes + shift + LENGTH)

    moved = docs.mapInArrow(send, "part long, ids binary, hashes binary, text binary, at binary, counts binary, bytes binary")
    found = moved.repartitionById(parts, F.col("part").cast("int")).mapInArrow(mark, "part long, ids binary, hashes binary, sizes binary, pairs binary")
    return found.repartitionById(parts, F.col("part").cast("int")).mapInArrow(_joined, "id long, hash long, spans binary")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every text each byte covered by a string of ``LENGTH`` bytes that also
    starts in a document with a smaller doc_id.

    Overlaps count, strings never cross documents, and all are judged on the texts as
    given.  ``docs`` needs doc_id and text; other columns are ignored.  A null text is
    empty, a null doc_id comes after all others, and rows that repeat a doc_id never
    shorten each other.  Returns one row per input row: doc_id, n_bytes, n_removed,
    n_spans (separate removed stretches) and ``kept``, the remaining bytes."""
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    spans = cut(repeated_spans(keyed.select("id", "hash", "text")))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            data, offsets = flat(piece.column("text"))
            kept, facts = [], []
            for i, own in enumerate(piece.column("spans").to_pylist()):
                mine = data[offsets[i] : offsets[i + 1]]
                gone = np.zeros(len(mine) + 2, np.int64)
                pairs = np.frombuffer(own or b"", np.int32).reshape(-1, 2)
                np.add.at(gone, pairs[:, 0] + 1, 1)
                np.add.at(gone, pairs[:, 1] + 1, -1)
                gone = np.cumsum(gone) > 0  # one place later than the byte
                kept.append(mine[~gone[1:-1]].tobytes())
                facts.append((len(mine), len(mine) - len(kept[-1]), int(np.count_nonzero(gone[1:] & ~gone[:-1]))))
            columns = [pa.array([f[i] for f in facts], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, ["id", "hash"], "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
