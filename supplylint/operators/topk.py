"""The first k rows of each group.

Written as ``row_number() <= k`` over a window, which Catalyst rewrites into a
partial group limit before the shuffle (``WindowGroupLimit``): each map task keeps at
most k rows per group, so a rule or key that holds millions of rows still ships only
k rows per input partition to the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, rank: str = "__rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ascending), with ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))


#: Row numbers that fit in one bit mask.
_BITS = 63


def count_and_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], row: str, last: str, k: int) -> DataFrame:
    """Per group its number of rows (``rows``) and its first k rows (``first_rows``), in
    one pass over ``df``.

    Rows are ordered by ``order``, then by the number ``row``, then by ``last``; together
    these columns must name each row once.  Neighbouring row numbers are packed into bit
    masks before the shuffle, and both results are read from the masks: the first k rows
    lie in the k masks that begin first, since each mask before a row's own holds an
    earlier row."""
    place = [*order, last]
    block = F.floor(F.col(row) / _BITS).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col(row), F.lit(_BITS)).cast("int"))
    masks = df.select(*keys, *place, block.alias("__block"), bit.alias("__bit")).groupBy(*keys, *place, "__block").agg(F.bit_or("__bit").alias("__mask"))
    # Both results need the mask alone, so Spark shuffles the masks once for the two.
    counts = masks.groupBy(*keys).agg(F.sum(F.bit_count("__mask")).cast("long").alias("rows"))
    held = F.filter(F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda i: F.getbit("__mask", i) == 1)
    numbers = F.transform(held, lambda i: F.col("__block") * _BITS + i)
    begun = masks.withColumn("__numbers", numbers).withColumn(row, F.col("__numbers")[0])
    nearest = first_per_group(begun, keys, [*order, row, last], k)
    found = F.struct(*order, F.col("__n").alias(row), last)
    rows = nearest.select(*keys, *place, F.explode("__numbers").alias("__n")).groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(found)), 1, k).alias("first_rows"))
    return counts.join(rows, list(keys))
