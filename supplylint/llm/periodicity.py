"""Runs of words that repeat with a short period, and texts without the repeats.

A run of period q and at least 4q words holds a block of 2^k words, placed at a multiple
of 2^k, with q between half of 2^k and 2^k, whose nearest other occurrence lies exactly q
words away.  So it is enough to ask for each such block where it occurs next in the
neighbouring windows: a suffix array has all its occurrences in one interval, and a
wavelet tree over that array finds the nearest one to either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import IS_SPACE, flat, mix, prefix_hash, range_hash, slices, spans
from supplylint.session import ship_library

LEAST_WORDS = 6
LEAST_PERIODS = 4
_STEP = 32


class Nearest:
    """Wavelet tree over a sequence of distinct numbers: the next smaller and greater ones
    within an interval of the sequence."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in range(int(values.max(initial=1)).bit_length() - 1, -1, -1):
            one = (values >> bit) & 1 == 1
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values in [low, high) are smaller than the given ones."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = (than >> bit) & 1 == 1
            count += np.where(one, b - a, 0)
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of the given rank (from 0) in [low, high)."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value += one.astype(np.int64) << bit
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        return value


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Suffix array of numbered words by doubling, and the repeated blocks met on the way:
    start, length, and the interval of the array with all occurrences.

    Suffixes whose first words tell them apart are settled, so natural text takes few rounds."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.diff(words[order], prepend=words[order[:1]] - np.uint64(1)))
    sizes = np.diff(first, append=n)
    rank, group = np.empty(n, np.int64), np.empty(n, np.int64)
    rank[order], group[order] = np.repeat(first, sizes), np.repeat(sizes, sizes)
    blocks, width = [], 1
    live = np.flatnonzero(group > 1)
    while len(live):
        # sort what is still tied by the rank of the words that follow
        after = live + width
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.lexsort((second, rank[live]))
        live, second, base = live[by], second[by], rank[live[by]]
        new = np.ones(len(live), bool)
        new[1:] = (base[1:] != base[:-1]) | (second[1:] != second[:-1])
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=len(live))
        outer = np.flatnonzero(np.diff(base, prepend=-1))
        offset = np.arange(len(live)) - np.repeat(outer, np.diff(outer, append=len(live)))
        rank[live] = np.repeat((base + offset)[heads], sizes)
        group[live] = np.repeat(sizes, sizes)
        width *= 2
        live = np.sort(live[group[live] > 1])
        at = live[live % width == 0]
        blocks.append((at, np.full(len(at), width), rank[at], rank[at] + group[at]))
    array = np.empty(n, np.int64)
    array[rank] = np.arange(n)
    return array, blocks


def near_repeats(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches [start, end) on which every word equals the one ``period`` further on."""
    array, blocks = suffix_array(words)
    none = np.zeros(0, np.int64)
    at, width, low, high = (np.concatenate(c) for c in zip(*blocks, strict=True)) if blocks else (none,) * 4
    # A pair of words serves period 1 only.
    asked = (width > 2) | (words[at] == words[np.minimum(at + 1, len(words) - 1)])
    at, width, low, high = at[asked], width[asked], low[asked], high[asked]
    if not len(at):
        return none, none, none
    # The tree holds only suffixes that some query can meet.
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, low, 1)
    np.add.at(edge, high, -1)
    met = np.cumsum(edge[:-1]) > 0
    place = np.concatenate([[0], np.cumsum(met)])
    tree, low, high = Nearest(array[met]), place[low], place[high]
    own = tree.smaller(low, high, at)
    found = []
    for step in (-1, 1):
        some = (own + step >= 0) & (own + step < high - low)
        other = tree.ranked(low[some], high[some], own[some] + step)
        period, start = np.abs(other - at[some]), np.minimum(other, at[some])
        fits = (period < width[some]) & (2 * period >= width[some])
        found.append((start[fits], start[fits] + width[some][fits], period[fits]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _extend(words: np.ndarray, edge: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """Move each edge on in one direction while words stay equal to those a period further on."""
    edge, moving = edge.copy(), np.arange(len(edge))
    reach = np.arange(_STEP) * step - (step < 0)
    while len(moving):
        at = edge[moving, None] + reach
        other = at + period[moving, None]
        inside = (at >= 0) & (other < len(words))
        same = inside & (words[np.where(inside, at, 0)] == words[np.where(inside, other, 0)])
        count = np.where(same.all(axis=1), _STEP, np.argmin(same, axis=1))
        edge[moving] += step * count
        moving = moving[count == _STEP]
    return edge


def runs(words: np.ndarray) -> np.ndarray:
    """All maximal runs of at least 4 periods and 6 words: rows of start, length, period,
    in order.  ``words`` are unsigned 64-bit hashes; equal words have equal ones."""
    start, end, period = near_repeats(words)
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    # Neighbouring blocks of a run overlap or touch: a progression that is extended once.
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] > end[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(start)) - 1 if len(heads) else heads
    period = period[heads]
    low, high = _extend(words, start[heads], period, -1), _extend(words, end[tails], period, 1)
    length = high - low + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.unique(np.stack([low[long], length[long], period[long]], axis=1), axis=0)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, runs and collapsed.

    ``runs`` lists start, length and period of every stretch of consecutive words that
    repeats with that smallest period, at least four times and over at least six words,
    and that no neighbouring word continues.  ``collapsed`` joins the words by single
    spaces, without what follows the first period of any run.  Words are separated by
    ASCII white space and compare exactly.  A null or empty text has no runs and collapses
    to an empty one; a text is always treated whole, and repeated rows alike."""
    ship_library(docs.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = flat(part.column("text"))
            starts, ends, bounds = spans(~IS_SPACE[data], offsets)
            n, rows = len(starts), np.arange(part.num_rows)
            row = np.repeat(rows, np.diff(bounds))
            # Words of different texts never count as equal.
            words = mix(range_hash(prefix_hash(data), starts, ends) + (row.astype(np.uint64) << np.uint64(40)))
            found = runs(words) if n else np.zeros((0, 3), np.int64)
            gone = np.zeros(n + 1, np.int64)
            np.add.at(gone, found[:, 0] + found[:, 2], 1)
            np.add.at(gone, found[:, 0] + found[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
            # Copy the kept words' bytes and one space after each but a text's last.
            last = np.append(row[kept][1:] != row[kept][:-1], True)[: len(kept)]
            edge = np.zeros(len(data) + 2, np.int8)
            edge[starts[kept]] += 1
            np.subtract.at(edge, ends[kept] + ~last, 1)
            copied = np.cumsum(edge[: len(data)], dtype=np.int8) > 0
            spaced = np.where(IS_SPACE[data], np.uint8(32), data)[copied]
            cuts = np.concatenate([[0], np.cumsum(copied)])[offsets]
            texts = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(spaced)).cast(pa.string())
            inside = np.searchsorted(found[:, 0], bounds)
            fields = [found[:, 0] - bounds[row[found[:, 0]]] if len(found) else found[:, 0], found[:, 1], found[:, 2]]
            lists = pa.ListArray.from_arrays(pa.array(inside, pa.int32()), pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(kind.value_type)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, texts], ["doc_id", "runs", "collapsed"])

    slim = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods (ties: the first,
    then the shortest period) and digests of all runs and of the collapsed text."""
    periods = lambda r, other: r["length"] * other["period"]
    # Runs come in order of start and period, so the first of equals stays.
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda top, r: F.when(periods(r, top) > periods(top, r), r).otherwise(top),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
