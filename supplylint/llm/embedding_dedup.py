"""Near-duplicate vectors by random hyperplanes, with every link verified."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.components import components
from supplylint.llm.texts import cut
from supplylint.session import ship_library

#: Vectors compared at once; larger buckets are compared block by block.
BLOCK = 2048
#: Chance that the tables miss a pair right at the threshold.
MISS = 2e-4


def plan_tables(vectors: int, threshold: float) -> tuple[int, int]:
    """Sign bits per table and number of tables: buckets of a few dozen unrelated
    vectors, and enough tables to find a pair at the threshold but for ``MISS``."""
    bits = min(30, max(6, math.ceil(math.log2(max(vectors, 1) / 48 + 1))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-same))


def _codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket number of each vector in each table."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _linked(left: pa.Table, right: pa.Table | None, table: int, threshold: float) -> list[np.ndarray]:
    """(id, linked rows, a row of the same linked set) of the vectors in two blocks (or
    within one).  A pair counts in the first table only that puts it in one bucket."""
    both = left if right is None else pa.concat_tables([left, right])
    ids, sizes = both["cls"].to_numpy(), both["size"].to_numpy()
    unpack = lambda name, kind: np.frombuffer(b"".join(both[name].to_pylist()), kind).reshape(len(ids), -1)
    vectors, codes = unpack("vector", np.float32).astype(np.float64), unpack("codes", np.int32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    split = left.num_rows
    if right is None:
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    else:
        a, b = np.nonzero(vectors[:split] @ vectors[split:].T >= threshold)
        b = b + split
    fresh = np.ones(len(a), bool)
    for t in range(table):
        fresh &= codes[a, t] != codes[b, t]
    a, b = a[fresh], b[fresh]
    links = np.bincount(a, sizes[b], len(ids)) + np.bincount(b, sizes[a], len(ids))
    root = ids.copy()
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        if (before == root).all():
            break
    found = links > 0
    return [ids[found], links[found].astype(np.int64), root[found]]


def near_vectors(table: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link the vectors whose cosine is ``threshold`` or more.

    ``table`` needs vec_id and embedding; other columns are ignored.  Equal vectors
    form one class first.  Sign hashing in several tables then brings similar classes
    into common buckets, whose members are compared in double precision.  A bucket of
    any size is compared in full, in blocks that go to different tasks, and a block
    reports link counts and joined sets, never its pairs.  Vectors that are null, zero
    or not finite throughout, and rows without a vec_id, link with nothing.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (least vec_id reachable, its own included) and kept (it is its own)."""
    ship_library(table.sparkSession)
    vector = F.col("embedding").cast("array<float>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    rows = cut(
        table.select(F.col("vec_id").cast("long"), F.when(whole & F.col("vec_id").isNotNull(), vector).alias("embedding")).withColumn(
            "key", F.when(F.col("embedding").isNotNull(), F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
        )
    )
    classes = cut(
        rows.where("embedding IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("cls"), F.count("*").alias("size"), F.first("embedding").alias("embedding"))
    )
    bits, tables = plan_tables(classes.count(), threshold)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [np.asarray(v, np.float32) for v in batch.column("embedding").to_pylist()]
            codes: list = [None] * len(arrays)
            for width in {len(v) for v in arrays}:
                at = [i for i, v in enumerate(arrays) if len(v) == width]
                own = np.stack([arrays[i] for i in at]).astype(np.float64)
                for i, c in zip(at, _codes(own, bits, tables), strict=True):
                    codes[i] = c
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("cls"), batch.column("size"), pa.array([v.tobytes() for v in arrays], pa.binary()),
                    pa.array([c.astype(np.int32).tobytes() for c in codes], pa.binary()), pa.array([c.tolist() for c in codes], pa.list_(pa.int64())),
                ],
                ["cls", "size", "vector", "codes", "buckets"],
            )

    coded = cut(classes.select("cls", "size", "embedding").mapInArrow(hashed, "cls long, size long, vector binary, codes binary, buckets array<long>"))
    # The length of a vector is part of its bucket: different lengths are never compared.
    placed = coded.select("cls", F.length("vector").alias("width"), F.posexplode("buckets").alias("t", "bucket"))
    counts = placed.groupBy("width", "t", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("cls"), F.col("blocks")).cast("int")
    members = (
        coded.select("cls", "size", "vector", "codes", F.length("vector").alias("width"), F.posexplode("buckets").alias("t", "bucket"))
        .join(cut(counts), ["width", "t", "bucket"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("lo", F.least("own", "other"))
        .withColumn("hi", F.greatest("own", "other"))
    )
    group = ["width", "t", "bucket", "lo", "hi"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            key = {c: rows[c][0].as_py() for c in ("t", "lo", "hi")}
            if key["lo"] == key["hi"]:
                found = _linked(rows, None, key["t"], threshold)
            else:
                first = rows["own"].to_numpy() == key["lo"]
                found = _linked(rows.filter(pa.array(first)), rows.filter(pa.array(~first)), key["t"], threshold)
            return pa.RecordBatch.from_arrays([pa.array(f, pa.int64()) for f in found], ["cls", "links", "root"])

        rest: pa.Table | None = None
        for batch in batches:  # sorted by group; a group is at most two blocks
            now = pa.Table.from_batches([batch])
            now = now if rest is None else pa.concat_tables([rest, now])
            keys = np.stack([now[c].to_numpy() for c in group], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield links(now.slice(a, b - a))
            rest = now.slice(cuts[-1]).combine_chunks() if now.num_rows else None
        if rest is not None and rest.num_rows:
            yield links(rest)

    found = cut(
        members.select("cls", "size", "vector", "codes", "own", *group)
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInArrow(compare, "cls long, links long, root long")
    )
    roots = components(found.select(F.col("cls").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("cls").agg(F.sum("links").alias("links"))
    named = cut(
        classes.select("key", "cls", "size")
        .join(links, "cls", "left")
        .join(roots.withColumnRenamed("vertex", "cls"), "cls", "left")
        .select("key", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "cls").alias("component_id"))
    )
    return rows.join(named, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
