"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.components import components
from supplylint.llm.texts import cut, slices
from supplylint.session import ship_library

SEED = 42
_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer: a bit is set if it is set in more
    than half of the XXH64 hashes of the word shingles, repeats included."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _AT_ONCE):
        part = words[at : at + _AT_ONCE + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if n > 1 or len(words) == shingle else [b" ".join(words)]
        raw = np.frombuffer(b"".join(map(xxh64_digest, grams, repeat(SEED))), np.uint8)
        ones += np.unpackbits(raw).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) of every row's whole text; null and wordless texts give 0."""
    ship_library(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").cast(pa.binary())
            fps = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def close_pairs(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (a, b) that connect the fingerprints (fp, rep) at most ``max_bits`` apart.

    Cut into ``max_bits + 2`` blocks, two close fingerprints agree in two blocks at
    least.  A join on those pairs of blocks finds the fingerprints that may be close
    to another one.  Within a block group no pairs are listed, since a group may hold
    any number of variants of one text: two fingerprints at distance d meet in a value
    that lies ``ceil(d / 2)`` flips from one and ``floor(d / 2)`` from the other.  All
    candidates that reach a value are linked to the first of them after a check of
    their Hamming distance.  With two bits, a value is reached by 65 fingerprints at
    most, so every group is bounded."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if not max_bits:
        return fps.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    count = max_bits + 2
    edges = [64 * i // count for i in range(count + 1)]
    masks = []
    for chosen in combinations(range(count), 2):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    blocks = fps.select("fp", "rep", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("k", "block"))
    shared = blocks.groupBy("k", "block").agg(F.count("*").alias("n")).where("n > 1").select("k", "block")
    candidates = cut(blocks.join(shared, ["k", "block"], "left_semi").select("fp", "rep").distinct())
    flips = [0] + [1 << i for i in range(63)] + [-(1 << 63)]
    met = (
        candidates.select("fp", "rep", F.explode(F.array(*(F.lit(f) for f in flips))).alias("flip"))
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
        .agg(F.collect_set(F.struct("rep", "fp")).alias("near"))
        .where(F.size("near") > 1)
        .select(F.array_min("near").alias("x"), F.explode("near").alias("y"))
    )
    apart = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp")))
    return met.where((apart <= max_bits) & (F.col("x.rep") != F.col("y.rep"))).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in ``max_bits`` bits or fewer.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, fp (signed 64-bit) and component_id, the smallest doc_id
    reachable by links, the row's own included.  Null and empty texts share the
    fingerprint 0.  Rows that repeat a doc_id count as one document; a null doc_id
    never names a group unless all its members lack one.  An empty table gives none."""
    prints = cut(fingerprints(docs, shingle))
    reps = cut(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    roots = components(close_pairs(reps.where("rep IS NOT NULL"), max_bits))
    named = cut(
        reps.join(roots.withColumnRenamed("vertex", "rep"), "rep", "left").select(
            "fp", F.coalesce("component", "rep").alias("component_id")
        )
    )
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without all but the first (smallest doc_id) of each group."""
    groups = near_duplicates(docs, shingle, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti")
