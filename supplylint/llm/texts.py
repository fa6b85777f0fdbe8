"""Helpers for text in Arrow batches: flat byte arrays, word positions and hashes.

The functions here run inside Spark tasks on one slice of a batch at a time, so memory
stays near a fixed multiple of ``SLICE_BYTES`` (or of the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from supplylint.session import ensure_checkpoint_dir

SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

# ASCII white space: space and the control characters from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def cut(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and continue from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds at most ``limit`` bytes of text; a longer
    text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offsets of the texts (null: empty)."""
    a = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(a.buffers()[1], np.int64, len(a) + 1, a.offset * 8)
    raw = a.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes; ascending ones take the least room."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return len(values).to_bytes(8, "little") + pa.compress(steps.tobytes(), "zstd", asbytes=True)


def unpack(raw: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little") * np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(pa.decompress(raw[8:], size, "zstd", asbytes=True), kind), dtype=kind)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n of the hash base (or of its inverse) modulo 2**64."""
    key = "inverse" if inverse else "base"
    have = _powers.get(key)
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, SLICE_BYTES + 2), _INVERSE if inverse else _BASE, np.uint64)
        steps[0] = 1
        have = _powers[key] = np.cumprod(steps)
    return have[: n + 1]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` derives the hash of any range."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values))[:-1], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges [start, end); equal content gives equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix) - 1, inverse=True)[starts] + (ends - starts).astype(np.uint64))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true values that do not cross a text's end: starts, ends, and
    the number of runs before each text (one more entry than texts)."""
    n = len(inside)
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    here = np.zeros(n + 1, bool)
    here[:n] = inside
    starts = np.flatnonzero(here & (first | ~before))
    ends = np.flatnonzero(before & (first | ~here))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, splits: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words (A-Z in lower case), and the number of words before
    each text.  ``splits`` says which bytes separate words: ASCII white space if not given."""
    data, offsets = flat(column)
    starts, ends, bounds = spans(~splits[data], offsets)
    return range_hash(prefix_hash(LOWER[data]), starts, ends), bounds
