"""Trie of conversation openings: who shares them, how they branch, what reuse saves.

Every conversation becomes a key: the ids of its turns, 16 bytes each, end to end.  The
keys are dealt out by range, so each task holds neighbouring conversations and builds a
radix tree over them.  Only openings that reach over the border of two ranges are seen by
several tasks; their figures add up, since each task knows how many turns its first and
last keys share with its neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylint.llm.radix_tree import Node, insert
from supplylint.llm.texts import cut
from supplylint.session import ship_library

WIDTH = 16
#: A range holds about so many bytes of keys, or so many conversations.
RANGE_BYTES = 8 << 20
RANGE_KEYS = 40_000
#: Lists of members that several tasks share travel in pieces of so many ids.
PIECE = 400

_FOUND = (
    "node binary, parent binary, range int, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, pieces array<string>"
)
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_id(role: Column, text: Column) -> Column:
    """16 bytes that stand for a role and a text; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, WIDTH)


def keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, key, and the UTF-8 length of each turn's text."""
    turn = F.struct("turn", turn_id(F.col("role"), F.col("text")).alias("id"), F.octet_length(F.coalesce("text", F.lit(""))).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    # Null turn numbers come first; the id settles ties.
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")).alias("key"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    )


def shared_turns(a: Column, b: Column) -> Column:
    """Number of leading turn ids that two keys have in common; null if one is null."""
    n = F.floor(F.least(F.length(a), F.length(b)) / WIDTH).cast("int")
    same = F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(a, (i - 1) * WIDTH + 1, F.lit(WIDTH)) == F.substring(b, (i - 1) * WIDTH + 1, F.lit(WIDTH)))
    first = F.array_position(same, F.lit(False)).cast("int")
    return F.when(a.isNull() | b.isNull(), None).when(n == 0, 0).when(first == 0, n).otherwise(first - 1)


def in_ranges(keyed: DataFrame) -> DataFrame:
    """Deal the keys out by range; add the range's number, and how many turns its first
    (last) key shares with the range before (after) it, -1 without such a range."""
    keyed = cut(keyed)
    size, count = keyed.agg(F.sum(F.length("key")), F.count("*")).first()
    parts = 1 + max((size or 0) // RANGE_BYTES, count // RANGE_KEYS)
    keyed = cut(keyed.repartitionByRange(parts, "key", "conv_id")).withColumn("range", F.spark_partition_id())
    # One row per range: few enough for one window and for every executor.
    order = Window.orderBy("range")
    ends = keyed.groupBy("range").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    shared = ends.select(
        "range",
        F.coalesce(shared_turns(F.col("low"), F.lag("high").over(order)), F.lit(-1)).alias("before"),
        F.coalesce(shared_turns(F.col("high"), F.lead("low").over(order)), F.lit(-1)).alias("after"),
    )
    return keyed.join(F.broadcast(cut(shared)), "range")


def digests(key: bytes, turns: int) -> list[bytes]:
    """Names of a key's beginnings of 0 to ``turns`` turns."""
    running, out = hashlib.sha256(), []
    for depth in range(turns + 1):
        out.append(running.copy().digest()[:WIDTH])
        running.update(key[depth * WIDTH : (depth + 1) * WIDTH])
    return out


def nodes_of(rows: list[tuple], number: int, before: int, after: int) -> Iterator[list]:
    """The trie nodes of one range of (conv_id, key, sizes), as rows of ``_FOUND``.

    The radix tree branches at any byte, but only depths at the end of a turn id give
    nodes.  A node that another range has too gets a name instead of a digest."""
    root = Node(b"", [], [])
    for conv, key, sizes in rows:
        insert(root, key, conv, sizes)
    low, high = min(r[1] for r in rows), max(r[1] for r in rows)
    names = digests(low, before), digests(high, after)
    out: list[list] = []
    # A frame: node, where its path begins, whether it lies on the first and the last key,
    # the frames of its children once they are done, and the totals below its end.
    stack = [(root, -1, True, True, [])]
    done: dict[int, tuple] = {}
    while stack:
        node, start, first, last, kids = stack.pop()
        end = max(start, 0) + len(node.path)
        if not kids and (below := node.edges.all()):
            stack.append((node, start, first, last, below))
            for kid in below:
                byte = kid.path[:1]
                stack.append((kid, end, first and low[end : end + 1] == byte, last and high[end : end + 1] == byte, []))
            continue
        totals = [done.pop(id(kid)) for kid in kids]
        members = len(node.values) + sum(t[0] for t in totals)
        least = min([*node.values, *(t[1] for t in totals)], default=None)
        fresh, leaves, saved = (sum(t[i] for t in totals) for i in (2, 3, 4))
        tops = [top for t in totals for top in t[5]]
        values = sorted(node.values)
        for depth in range(end // WIDTH, start // WIDTH, -1):
            old, goes_on = first and depth <= before, last and depth <= after
            size = node.sample[depth - 1] if depth else 0
            leaves += not tops and not goes_on
            saved += members * size - (0 if old else size)
            name = names[0][depth] if old else names[1][depth] if goes_on else None
            for top in tops:
                out[top][1 if name else 5] = name or least
            ids = [str(c) for c in values] if depth * WIDTH == end else []
            digest = hashlib.sha256(",".join(ids).encode()).hexdigest() if ids and not name else None
            pieces = [",".join(ids[i : i + PIECE]) for i in range(0, len(ids), PIECE)] if name else None
            tops = [len(out)]
            out.append([name, None, number, depth, least, None, members, fresh, leaves, saved, digest, pieces])
            fresh = 0 if old else 1
        done[id(node)] = members, least, fresh, leaves, saved, tops
    return iter(out)


def partial_nodes(ranged: DataFrame) -> DataFrame:
    """The nodes of every range."""
    ship_library(ranged.sparkSession)
    schema = pa.schema([
        ("node", pa.binary()), ("parent", pa.binary()), ("range", pa.int32()),
        *((n, pa.int64()) for n in ("depth", "conv_id", "parent_conv_id", *_SUMS)), ("ends_sha256", pa.string()), ("pieces", pa.list_(pa.string())),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], None
        for batch in batches:
            if batch.num_rows:
                place = tuple(batch.column(n)[0].as_py() for n in ("range", "before", "after"))
                rows += zip(*(batch.column(n).to_pylist() for n in ("conv_id", "key", "sizes")), strict=True)
        found = list(nodes_of(rows, *place)) if place else []
        for at in range(0, len(found), 10_000):
            columns = zip(*found[at : at + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return ranged.select("range", "before", "after", "conv_id", "key", "sizes").mapInArrow(run, _FOUND)


def member_digests(split: DataFrame) -> DataFrame:
    """SHA-256 of the member lists of nodes that several ranges share.

    The pieces of a list stream past one after the other, so that even the members of a
    conversation that a third of all others repeat never stand in memory together."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([running.hexdigest()])], ["node", "digest"])
        for batch in batches:
            for node, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                if node != now:
                    if running:
                        yield row()
                    now, running = node, hashlib.sha256(piece.encode())
                else:
                    running.update(b"," + piece.encode())
        if running:
            yield row()

    pieces = split.select("node", "range", F.posexplode("pieces").alias("at", "piece"))
    return pieces.repartition("node").sortWithinPartitions("node", "range", "at").select("node", "piece").mapInArrow(run, "node binary, digest string")


def opening_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of d turns (role and text), from d = 0 on.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    conversation's turns are ordered by ``turn``, null first; ties are ordered by a hash of
    role and text, and a repeated row is a turn of its own.  Null roles and texts count as
    empty, rows without conv_id are left out.  ``conversations`` (conv_id) names
    conversations that count even without turns.  Without any conversation the result is
    empty.  The turn ids of one conversation must fit in one row.

    Returns conv_id (the smallest of the conversations that begin so), depth,
    parent_conv_id (null at depth 0), n_convs, n_children, n_leaves (childless nodes below,
    itself included), saved_tokens (the UTF-8 bytes of last texts that repeat, in this
    node and all below) and ends_sha256 (of the ascending, comma-joined conv_ids of the
    conversations that end here)."""
    found = cut(partial_nodes(in_ranges(keys(turns, turns if conversations is None else conversations))))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    split = found.where("node IS NOT NULL")
    merged = split.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *(F.sum(n).alias(n) for n in _SUMS)
    )
    merged = cut(merged.join(member_digests(split), "node", "left").withColumnRenamed("digest", "ends_sha256"))
    below = found.where("node IS NULL AND parent IS NOT NULL").select("parent", *(c for c in columns if c != "parent_conv_id"))
    below = below.unionByName(merged.where("parent IS NOT NULL").drop("node"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = found.where("node IS NULL AND parent IS NULL").select(columns)
    top = merged.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)
    nodes = whole.unionByName(top).unionByName(below.join(parents, "parent").select(columns))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
