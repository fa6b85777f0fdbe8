"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylint.llm.texts import cut


def components(edges: DataFrame) -> DataFrame:
    """Map every vertex of the undirected edges (a, b) to the least vertex it reaches.

    Returns (vertex, component) without the least vertices themselves.  Alternates two
    steps that replace each vertex's edges by edges to its least neighbour: first for
    its greater neighbours, then for its lesser ones.  Every component shrinks to a
    star in a number of rounds that grows with the logarithm of its size, whatever its
    diameter.  Each round is written to the checkpoint folder, so a lost executor
    costs one round at most."""
    now = cut(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    state = _state(now)
    while state[0]:
        both = now.select(F.col("hi").alias("v"), F.col("lo").alias("w")).unionByName(
            now.select(F.col("lo").alias("v"), F.col("hi").alias("w"))
        )
        least = both.groupBy("v").agg(F.least(F.min("w"), F.first("v")).alias("m"))
        large = both.where("w > v").join(least, "v").select(F.col("w").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")
        )
        now = cut(small.select("e.*").where("hi <> lo").distinct())
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Size and content hash of the edge set: equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo") % F.lit(1 << 40))).first())
