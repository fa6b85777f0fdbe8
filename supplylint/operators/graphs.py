"""Iterative graph walks over edge lists held as DataFrames.

Each walk goes in rounds along the edge list and stops when a round reaches nothing new.  The driver loop runs once per round (the length
of the longest shortest path), never once per vertex or edge.  Each round's state is
checkpointed to the shared checkpoint folder so that the plan's lineage does not
grow with the number of rounds and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import rank_rows


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state and cut its lineage."""
    return df.checkpoint(eager=True)


def distance_to_sinks(edges: DataFrame, vertices: DataFrame, group: str = "submission_id") -> DataFrame:
    """Shortest number of edges from each vertex to a vertex without outgoing edges.

    ``edges`` has (group, src, dst) and ``vertices`` (group, v).  Every endpoint of an
    edge counts as a vertex too.  Vertices from which every path runs into a cycle
    get NULL."""
    e = edges.select(group, "src", "dst").distinct()
    all_v = (
        vertices.select(group, "v")
        .unionByName(e.select(group, F.col("src").alias("v")))
        .unionByName(e.select(group, F.col("dst").alias("v")))
        .distinct()
    )
    has_out = e.select(group, F.col("src").alias("v")).distinct()
    reached = _cut(
        all_v.join(has_out, [group, "v"], "left_anti").withColumn("depth", F.lit(0))
    )
    frontier = reached
    level = 0
    while True:
        level += 1
        step = (
            e.join(frontier.select(group, F.col("v").alias("dst")), [group, "dst"])
            .select(group, F.col("src").alias("v"))
            .distinct()
            .join(reached.select(group, "v"), [group, "v"], "left_anti")
            .withColumn("depth", F.lit(level))
        )
        frontier = _cut(step)
        if frontier.isEmpty():
            break
        reached = _cut(reached.unionByName(frontier))
    return all_v.join(reached, [group, "v"], "left")


def _replace(df: DataFrame, column: str, vertices: DataFrame, group: str, old: str, new: str) -> DataFrame:
    """Replace a column of vertices by their numbers (``v`` by ``n``) or the reverse."""
    known = vertices.select(F.col(group).alias("__group"), F.col(old).alias("__old"), F.col(new).alias("__new"))
    joined = df.join(known, F.col(group).eqNullSafe(F.col("__group")) & (F.col(column) == F.col("__old")))
    return joined.withColumn(column, F.col("__new")).select(*df.columns)


def _reached_sets(edges: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """What each vertex reaches by one or more edges, as sets of bits.

    Vertices are numbered from 0 within their group.  Returns the vertices (group, v, n) and
    the sets (group, src, word, bits), where bit i of ``bits`` stands for vertex
    64 * word + i.  In each round a vertex takes over what those its edges lead to reached
    in the round before, so words of 64 vertices move along the edges, never pairs."""
    e = edges.select(group, "src", "dst").distinct()
    ends = e.select(group, F.col("src").alias("v")).union(e.select(group, F.col("dst").alias("v"))).distinct()
    vertices = _cut(rank_rows(ends, [group], [("v", "asc")], "n").withColumn("n", F.col("n") - F.lit(1)))
    e = _cut(_replace(_replace(e, "src", vertices, group, "v", "n"), "dst", vertices, group, "v", "n"))
    word, bit = F.floor(F.col("dst") / F.lit(64)), F.expr("shiftleft(1L, CAST(dst % 64 AS INT))")
    key, none = [group, "src", "word"], F.lit(0).cast("long")
    sets = _cut(e.groupBy(group, "src", word.alias("word")).agg(F.bit_or(bit).alias("bits")).withColumn("fresh", F.col("bits")))
    while not (fresh := sets.where(F.col("fresh") != none)).isEmpty():
        taken = e.join(fresh.select(group, F.col("src").alias("dst"), "word", F.col("fresh").alias("bits")), [group, "dst"])
        known = sets.select(*key, "bits", F.col("bits").alias("held")).unionByName(taken.select(*key, "bits", none.alias("held")))
        grown = known.groupBy(*key).agg(F.bit_or("bits").alias("bits"), F.bit_or("held").alias("held"))
        sets = _cut(grown.select(*key, "bits", F.col("bits").bitwiseXOR(F.col("held")).alias("fresh")))
    return vertices, sets


def transitive_reach(edges: DataFrame, group: str = "submission_id") -> DataFrame:
    """All (group, src, dst) with dst reachable from src by one or more edges."""
    vertices, sets = _reached_sets(edges, group)
    members = F.expr("filter(sequence(0, 63), i -> getbit(bits, i) = 1)")
    pairs = _replace(sets, "src", vertices, group, "n", "v").select(group, "src", "word", F.explode(members).alias("i"))
    pairs = pairs.select(group, "src", (F.col("word") * F.lit(64) + F.col("i")).alias("dst"))
    return _replace(pairs, "dst", vertices, group, "n", "v")


def reach_counts(edges: DataFrame, group: str = "submission_id") -> DataFrame:
    """Per (group, src) with outgoing edges: ``reachable``, the number of other vertices
    reachable from it, and ``in_cycle``, whether it reaches itself."""
    vertices, sets = _reached_sets(edges, group)
    itself = F.when(F.col("word") == F.floor(F.col("src") / F.lit(64)), F.expr("getbit(bits, CAST(src % 64 AS INT))")).otherwise(F.lit(0))
    counts = sets.groupBy(group, "src").agg(
        F.sum(F.bit_count("bits") - itself).alias("reachable"), (F.max(itself) == F.lit(1)).alias("in_cycle")
    )
    return _replace(counts, "src", vertices, group, "n", "v")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the least vertex id) of every vertex of an undirected graph
    given as (a, b) edges, by iterative min-label propagation.  Each round joins the
    current labels with the edges, keeps the least label seen per vertex, and stops
    when no label changes."""
    e = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = _cut(
        e.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    )
    while True:
        step = (
            e.join(labels.select(F.col("v").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy(F.col("a").alias("v"))
            .agg(F.min("nl").alias("nl"))
        )
        new = _cut(
            labels.join(step, "v", "left").select(
                "v", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
            )
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    return labels
