"""Group statistics joined back to rows: duplicates, conflicts and totals.

Window functions over a group key put every row of a group into one task and cannot
pre-aggregate, so a hot key (one product holding a tenth of all rows) becomes one
huge sort.  Every group check here is written instead as a ``groupBy`` (with partial,
map-side aggregation, so a hot key shrinks to one row per input partition before the
shuffle) followed by an equi-join of the small per-group result back onto the rows.
The per-group side grows with the sheets, and a plan over all sheets has dozens of such
joins, whose broadcasts would all be held by the driver at once.  So these joins are merge
joins; adaptive execution splits skewed partitions of the row side.

"First" and "last" rows compare the struct (part_no, row_no, file_id), which is unique
per submission and sheet, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import values as V
from .context import order_key

_SUB = "submission_id"


def join_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    aggs: dict[str, Column],
    where: Column | None = None,
    null_safe: bool = True,
    tag: str = "g",
    source: DataFrame | None = None,
    finish: dict[str, Column] | None = None,
) -> DataFrame:
    """Add per-group aggregates to every row of a group.

    With ``finish``, the aggregates are not kept: the named columns are computed from
    them instead, in the same projection (plans stay short to analyse).

    Groups are (submission_id, *keys); with ``null_safe`` NULL key values form a group
    of their own.  Only rows satisfying ``where`` feed the aggregates; rows outside any
    aggregated group get NULL statistics.  The statistics are computed over ``source``
    (the sheet's own rows, by default ``df``), so a frame that has already gathered
    other helper columns is not aggregated again."""
    src = df if source is None else source
    src = src if where is None else src.where(where)
    if not null_safe:
        src = src.dropna(subset=list(keys))
    # Fields of structs compare with NULLs equal.  One struct serves as the key of the
    # groups and of the join, so the statistics are shuffled once for both.
    key = F.struct(_SUB, *keys)
    stats = src.groupBy(key.alias(f"__{tag}_key")).agg(*[v.alias(n) for n, v in aggs.items()])
    joined = df.join(stats.hint("merge"), key == F.col(f"__{tag}_key"), "left")
    keep = [F.col(c) for c in df.columns]
    if finish is None:
        return joined.select(*keep, *[F.col(n) for n in aggs])
    return joined.select(*keep, *[v.alias(n) for n, v in finish.items()])


def mark_repeats(
    df: DataFrame,
    keys: Sequence[str],
    flag: str,
    where: Column | None = None,
    keep: str = "first",
    source: DataFrame | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row is a repeat of an earlier (``keep="first"``) or a
    later (``keep="last"``) row of the same submission with equal keys, NULLs equal.
    Only rows satisfying ``where`` take part."""
    pick = F.min if keep == "first" else F.max
    cond = F.col(f"__{flag}_pos") != order_key()
    if where is not None:
        cond = where & cond
    return join_group_stats(
        df,
        keys,
        {f"__{flag}_pos": pick(order_key())},
        where=where,
        tag=flag,
        source=source,
        finish={flag: F.coalesce(cond, F.lit(False))},
    )


def mark_group_size(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    where: Column | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``column``: the number of rows of the row's group (NULL keys equal)."""
    return join_group_stats(
        df, keys, {column: F.count(F.lit(1))}, where=where, tag=column, source=source
    )


def mark_conflicts(df: DataFrame, keys: Sequence[str], values: dict[str, Column], tag: str, source: DataFrame | None = None) -> DataFrame:
    """Add one boolean column per entry of ``values`` (flag: value): the row's group carries
    two or more different non-NULL values.  Groups with a NULL key never conflict.

    All values of a key share one aggregate and one join."""
    filled = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    ends = {f"__{flag}_{end}": pick(value) for flag, value in values.items() for end, pick in (("lo", F.min), ("hi", F.max))}
    fired = {flag: F.coalesce(filled & (F.col(f"__{flag}_lo") != F.col(f"__{flag}_hi")), F.lit(False)) for flag in values}
    return join_group_stats(df, keys, ends, where=filled, null_safe=False, tag=tag, source=source, finish=fired)


def mark_wrong_total(df: DataFrame, keys: Sequence[str], value: str, total: int, flag: str, source: DataFrame) -> DataFrame:
    """Add boolean ``flag``: the numbers in ``value`` over the row's group in ``source`` do not
    add up to exactly ``total``.  Other cells add nothing; a group without numbers or with a
    NULL key is never flagged.

    Numbers of any length are added by groups of digits: first within each place, with
    partial aggregation, then over the few places of a group."""
    groups = source.where(reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys)))
    places = groups.select(_SUB, *keys, F.inline(V.digit_groups(value))).groupBy(_SUB, *keys, "place").agg(F.sum("value").alias("value"))
    sums = f"__{flag}_sums"
    return join_group_stats(
        df,
        keys,
        {sums: F.collect_list(F.struct("place", "value"))},
        null_safe=False,
        tag=flag,
        source=places,
        finish={flag: F.coalesce(~V.adds_up_to(F.col(sums), total), F.lit(False))},
    )


def mark_conflict(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    flag: str,
    null_safe: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row's group carries two or more different non-NULL
    values of ``value``.  Groups with a NULL key never conflict unless ``null_safe``."""
    v = f"__{flag}_v"
    src = (df if source is None else source).withColumn(v, value)
    where = F.col(v).isNotNull()
    if not null_safe:
        for k in keys:
            where = where & F.col(k).isNotNull()
    fired = F.col(f"__{flag}_lo") != F.col(f"__{flag}_hi")
    if not null_safe:
        for k in keys:
            fired = F.col(k).isNotNull() & fired
    return join_group_stats(
        df,
        keys,
        {f"__{flag}_lo": F.min(v), f"__{flag}_hi": F.max(v)},
        where=where,
        null_safe=null_safe,
        tag=flag,
        source=src,
        finish={flag: F.coalesce(fired, F.lit(False))},
    )
