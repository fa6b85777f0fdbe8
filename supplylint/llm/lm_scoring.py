"""Language-model scores of texts by context-tree weighting over bytes.

Every byte is predicted bit by bit.  For each bit there is a tree of contexts: the
preceding zero to ``DEPTH`` bytes.  A node estimates the bit from the counts it has seen
(Krichevsky-Trofimov), and the weighting of all prunings of the tree mixes the estimates
of all depths.

The counts are kept exactly, in a table that grows with the corpus.  It is dealt out by the
last ``TOP`` + 1 bytes of context, so that a part holds whole subtrees.  A chunk of texts sends
each of its distinct symbols in context once to their part and gets the log probability back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import IS_SPACE, LOWER, cut, flat, mix, slices
from supplylint.session import ship_library

DEPTH = 5
#: Contexts up to this length join the subtrees.  Every task has their nodes, whose number
#: is bounded by the alphabet and not by the corpus.
TOP = 2
CHUNK_BYTES = 12 << 20
_END = 10
_BYTE = np.uint64(8)


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every symbol of the texts, its ``DEPTH`` predecessors, the nearest one first,
    and itself in one integer; and the number of symbols before each text.  Symbols are the
    bytes with A-Z in lower case and each run of white space between words as one space,
    then an end sign."""
    data, offsets = flat(column)
    space = IS_SPACE[data]
    after = np.concatenate([[False], space[:-1]]) if len(space) else space
    starts = offsets[:-1][np.diff(offsets) > 0]
    after[starts] = True  # no space at the start of a text
    words = np.concatenate([[0], np.cumsum(~space)])
    closing = words[1:] == np.repeat(words[offsets[1:]], np.diff(offsets))  # no space at its end either
    keep = ~(space & (after | closing))
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    raw = np.where(space, 32, LOWER[data])[keep].astype(np.uint64)
    # DEPTH end signs after each text: the first is a symbol, all are context for the next
    texts = len(offsets) - 1
    line = np.full(len(raw) + DEPTH * (texts + 1), _END, np.uint64)
    shift = np.repeat(np.arange(1, texts + 1) * DEPTH, np.diff(kept))
    at = np.arange(len(raw)) + shift
    line[at] = raw
    ends = kept[1:] + np.arange(1, texts + 1) * DEPTH
    where = np.sort(np.concatenate([at, ends]))
    keys = line[where]
    for back in range(1, DEPTH + 1):
        keys |= line[where - back] << np.uint64(8 * (DEPTH + 1 - back))
    return keys, kept + np.arange(texts + 1)


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed steps, with the bytes of equal weight side by side: the steps
    of a part's ascending keys take a third less room that way."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    size = int.from_bytes(raw[:8], "little") * width
    planes = np.frombuffer(pa.decompress(raw[8:], size, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel(), dtype=kind)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0 (Stirling's series, shifted by 8)."""
    product = np.ones_like(x)
    for i in range(8):
        product *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


_SMALL = np.arange(1 << 16, dtype=np.float64)
_SMALL_HALF, _SMALL_WHOLE = _log_gamma(_SMALL + 0.5), _log_gamma(_SMALL + 1)


def _log_gamma_of_counts(counts: np.ndarray, add: float, small: np.ndarray) -> np.ndarray:
    out = small[np.minimum(counts, len(small) - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= len(small))
    out[large] = _log_gamma(counts[large] + add)
    return out


def weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of nodes with these counts: their own probability of a one (zero where nothing was
    counted), their weight against the nodes below them, and the weighted log probability
    of what they counted.  ``deeper`` adds up the latter over the nodes below."""
    half = [_log_gamma_of_counts(n, 0.5, _SMALL_HALF) for n in (zeros, ones)]
    estimate = half[0] + half[1] - _log_gamma_of_counts(zeros + ones, 1, _SMALL_WHOLE) - np.log(np.pi)
    own = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), 0)
    if deeper is None:
        return own, np.ones(len(own)), estimate
    both = np.logaddexp(estimate, deeper)
    return own, np.exp(np.minimum(0, estimate - both)), both - np.log(2)


class State(NamedTuple):
    """The mixture on the way down to some nodes: what is mixed so far, the weight that is
    left, and the estimate of the last node that has counts."""

    mixed: np.ndarray
    rest: np.ndarray
    last: np.ndarray

    def at(self, where: np.ndarray) -> State:
        return State(*(x[where] for x in self))

    def through(self, own: np.ndarray, weight: np.ndarray) -> State:
        share = np.where(own > 0, self.rest * weight, 0)
        last = np.where(own > 0, own, self.last)
        return State(self.mixed + share * last, self.rest - share, last)


def _start(n: int) -> State:
    return State(np.zeros(n), np.ones(n), np.full(n, 0.5))


def _shorter(keys: np.ndarray) -> np.ndarray:
    """The same symbols (or nodes) without the farthest byte of their context."""
    return keys >> np.uint64(16) << _BYTE | keys & np.uint64(255)


class Subtrees:
    """The nodes with more than ``TOP`` bytes of context, from distinct symbols in context
    in ascending order and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = [(keys, counts, np.zeros(0, np.int64))]
        for _ in range(DEPTH - TOP - 1):
            keys, up = np.unique(_shorter(keys), return_inverse=True)
            counts = np.bincount(up, counts, len(keys))
            self.levels.append((keys, counts, up))

    def grow(self, bit: int) -> tuple[list, tuple[np.ndarray, ...]]:
        """For this bit, from the longest contexts up: each node's own probability and
        weight, and the node above it.  Then, for the last of these levels: the nodes above
        it by name, the counts of zeros and ones, and the weighted log probability.  Also
        gives the node of each symbol, ahead of the levels."""
        grown: list = []
        before = weighted = None
        for keys, counts, up in self.levels:
            prefix = keys >> np.uint64(8 - bit)
            new = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            first, number = np.flatnonzero(new), np.cumsum(new) - 1
            ones = np.add.reduceat(counts * (keys >> np.uint64(7 - bit) & np.uint64(1)), first)
            zeros = np.add.reduceat(counts, first) - ones
            deeper = None
            if before is None:
                grown.append(number)
            else:
                above = number[up[before]]
                grown[-1] = (*grown[-1], above)
                deeper = np.bincount(above, weighted, len(first))
            own, weight, weighted = weigh(zeros, ones, deeper)
            grown.append((own, weight))
            before = first
        short = _shorter(keys[first])
        names = short >> _BYTE << _BYTE | (short & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)
        return grown, (names, zeros, ones, weighted)

    def log_probabilities(self, top: Top) -> np.ndarray:
        """log10 of the probability of each symbol in its context: for every bit, the mixture
        of the nodes from the empty context down to the longest one that was seen."""
        keys = self.levels[0][0]
        out = np.zeros(len(keys))
        for bit in range(8):
            (number, *levels), (names, *_) = self.grow(bit)
            state = top.state(names)
            for own, weight, *above in reversed(levels):
                state = (state.at(above[0]) if above else state).through(own, weight)
            p = np.clip(state.mixed + state.rest * state.last, 1e-9, 1 - 1e-9)[number]  # what no node claimed follows the last one seen
            out += np.log10(np.where(keys >> np.uint64(7 - bit) & np.uint64(1), p, 1 - p))
        return out


class Top:
    """The nodes with up to ``TOP`` bytes of context, and the mixture down to each."""

    def __init__(self, names: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray):
        levels = []
        for depth in range(TOP, -1, -1):
            own, weight, weighted = weigh(zeros, ones, deeper)
            short, up = np.unique(_shorter(names) if depth else np.zeros_like(names), return_inverse=True)
            levels.append((names, own, weight, up))
            names, (zeros, ones, deeper) = short, (np.bincount(up, x, len(short)) for x in (zeros, ones, weighted))
        self.levels: list[tuple[np.ndarray, State]] = []
        state = _start(len(names))
        for names, own, weight, up in reversed(levels):
            state = state.at(up).through(own, weight)
            self.levels.append((names, state))

    def state(self, names: np.ndarray) -> State:
        """The mixture down to these nodes, or to the last one above them that was seen."""
        out = _start(len(names))
        for back, (known, state) in zip(range(TOP, -1, -1), self.levels, strict=True):
            wanted = names
            for _ in range(back):
                wanted = _shorter(wanted)
            seen = np.flatnonzero(np.isin(wanted, known))
            at = np.searchsorted(known, wanted[seen])
            for mine, theirs in zip(out, state, strict=True):
                mine[seen] = theirs[at]
        return out


class Model(NamedTuple):
    """``table`` has the distinct symbols in context and their counts, by part."""

    table: DataFrame
    parts: int
    top: Top


def _coded(texts: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: distinct symbols in context, the number of each symbol among them, and
    the number of symbols before each text."""
    out = []
    for piece in slices([texts], limit=3 << 20):
        keys, bounds = symbols(piece.column("text"))
        coded = pa.array(keys).dictionary_encode()
        out.append((coded.dictionary.to_numpy(), coded.indices.to_numpy(), bounds))
    return out


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, Iterator[tuple[int, int, int]]]:
    """An order of the keys by part, and (part, start, end) of those that have any."""
    part = (mix(keys >> np.uint64(8 * (DEPTH - TOP))) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return order, ((p, a, b) for p, a, b in zip(range(parts), cuts, cuts[1:], strict=False) if b > a)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    known, number = np.unique(np.concatenate(keys), return_inverse=True)
    return known, np.bincount(number, np.concatenate(counts), len(known)).astype(np.int64)


def _received(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for b in batches:
        keys += [unpacked(raw, np.uint64) for raw in b.column("keys").to_pylist()]
        counts += [unpacked(raw, np.int64) for raw in b.column("counts").to_pylist()]
    return _merged(keys, counts)


def fit(docs: DataFrame) -> Model:
    """Count every symbol in its context over all whole texts."""
    ship_library(docs.sparkSession)
    parts = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = "part int, keys binary, counts binary"

    def rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, dealt = _dealt(keys, parts)
        for p, a, b in dealt:
            columns = [pa.array([packed(x[order[a:b]])], pa.binary()) for x in (keys, counts)]
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), *columns], ["part", "keys", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slices(batches, limit=CHUNK_BYTES):
            coded = _coded(chunk)
            yield from rows(*_merged([k for k, _, _ in coded], [np.bincount(n, minlength=len(k)) for k, n, _ in coded]))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _received(batches)
        if len(keys):
            yield from rows(keys, counts)

    def subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _received(batches)
        if len(keys):
            trees = Subtrees(keys, counts)
            for bit in range(8):
                names, *sums = trees.grow(bit)[1]
                known, number = np.unique(names, return_inverse=True)
                columns = [known.astype(np.int64), *(np.bincount(number, x, len(known)) for x in sums)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["name", "zeros", "ones", "deeper"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, schema).repartition(parts, "part")
    table = cut(counted.mapInArrow(add, schema))
    nodes = table.mapInArrow(subtrees, "name long, zeros double, ones double, deeper double")
    top = nodes.groupBy("name").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "deeper"))).toArrow().sort_by("name")
    names, *sums = (top.column(c).to_numpy() for c in ("name", "zeros", "ones", "deeper"))
    return Model(table, parts, Top(names.astype(np.uint64), *sums))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, hash, score, bits_per_byte) of every row's whole text: the log10
    probability of its symbols, and the code length per byte of the text as it stands.  ``hash`` identifies the
    text; a null text is scored as an empty one, and repeated rows alike."""
    ship_library(docs.sparkSession)
    parts = model.parts
    top = docs.sparkSession.sparkContext.broadcast(model.top)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the texts of a chunk (part -1), and one with its distinct symbols in
        context for each part."""

        def row(part: int, body: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([part], pa.int32()), pa.array([body], pa.binary())], ["chunk", "part", "body"])

        dense = pa.Codec("zstd", compression_level=7)  # the texts are written twice
        chunk = TaskContext.get().partitionId() << 32
        for texts in slices(batches, limit=CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=dense)) as stream:
                stream.write_batch(texts)
            yield row(-1, sink.getvalue().to_pybytes())
            keys = np.unique(np.concatenate([k for k, _, _ in _coded(texts)]))
            order, dealt = _dealt(keys, parts)
            for p, a, b in dealt:
                yield row(p, packed(keys[order[a:b]]))
            chunk += 1

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known, counts = [], [], []
        for b in batches:
            for chunk, part, body, n in zip(*(b.column(c).to_pylist() for c in ("chunk", "part", "body", "counts")), strict=True):
                keys = unpacked(body, np.uint64)
                if n is None:
                    asked.append((chunk, part, keys))
                else:
                    known.append(keys)
                    counts.append(unpacked(n, np.int64))
        if not asked:
            return
        wanted = [k for _, _, k in asked]
        keys, sums = _merged(known + wanted, counts + [np.zeros(len(k), np.int64) for k in wanted])
        found = Subtrees(keys, sums).log_probabilities(top.value).astype(np.float32)
        for chunk, part, own in asked:
            values = found[np.searchsorted(keys, own)].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([part], pa.int32()), pa.array([values], pa.binary())], ["chunk", "part", "found"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                with pa.ipc.open_stream(batch.column("body")[i].as_buffer()) as stream:
                    texts = stream.read_next_batch()
                coded = _coded(texts)
                keys = np.unique(np.concatenate([k for k, _, _ in coded]))
                values = np.zeros(len(keys))
                answers = sorted(batch.column("answers")[i].as_py(), key=lambda a: a["part"])
                values[_dealt(keys, parts)[0]] = np.frombuffer(b"".join(a["found"] for a in answers), np.float32)
                sums = np.concatenate([np.add.reduceat(values[np.searchsorted(keys, k)][n], bounds[:-1]) for k, n, bounds in coded])
                bits = -sums / np.log10(2) / np.maximum(1, pc.binary_length(texts.column("text")).to_numpy())
                yield pa.RecordBatch.from_arrays([texts.column("doc_id"), texts.column("hash"), pa.array(sums), pa.array(bits)], ["doc_id", "hash", "score", "bits_per_byte"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("hash"), text.alias("text"))
    chunks = cut(keyed.mapInArrow(ask, "chunk long, part int, body binary"))
    asked = chunks.where("part >= 0").withColumn("counts", F.lit(None).cast("binary"))
    known = model.table.select(F.lit(-1).cast("long").alias("chunk"), "part", F.col("keys").alias("body"), "counts")
    answers = asked.unionByName(known).repartition(parts, "part").mapInArrow(answer, "chunk long, part int, found binary")
    by_chunk = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "found")).alias("answers"))
    return chunks.where("part = -1").drop("part").join(by_chunk, "chunk").mapInArrow(add, "doc_id long, hash long, score double, bits_per_byte double")
