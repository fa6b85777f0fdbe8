"""Reference checks between sheets of one submission.

A lookup marks each row whose key tuple occurs among the non-NULL key tuples of a
parent sheet of the same submission.  It is a left join to the parent's *distinct*
keys plus a marker column, so rows are neither lost nor multiplied; Catalyst plans it
as a partial-then-final aggregate on the parent and one merge join, since the keys grow
with the sheets and broadcasts of many lookups would add up in the driver.  Adaptive
execution splits skewed partitions of the checked sheet.

``presence`` marks whether a submission has any row in a parent sheet at all, which
several rules need ("if the parent is empty, every row fires" or "skip the rule").
It is derived from the distinct file ids of each sheet table, a tiny relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .context import Workbooks

_SUB = "submission_id"


def mark_found(
    df: DataFrame,
    parent: DataFrame,
    left: Sequence[Column | str],
    right: Sequence[Column | str],
    flag: str,
    parent_where: Column | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row's (submission, *left) tuple equals the
    (submission, *right) tuple of some parent row.  NULL key parts never match."""
    tmp = [f"__{flag}_k{i}" for i in range(len(right))]
    p = parent if parent_where is None else parent.where(parent_where)
    # One aggregate gives the distinct key tuples; tuples with a NULL part never match.
    keys = p.groupBy(
        F.col(_SUB).alias(f"__{flag}_s"),
        *[F.concat(F.lit("v"), F.col(r) if isinstance(r, str) else r).alias(t) for r, t in zip(right, tmp)],
    ).agg(F.lit(True).alias(f"__{flag}_hit"))
    cond = F.col(_SUB) == F.col(f"__{flag}_s")
    for lcol, t in zip(left, tmp):
        lc = F.col(lcol) if isinstance(lcol, str) else lcol
        cond = cond & (null_spread_key(lc) == F.col(t))
    joined = df.join(keys.hint("merge"), cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col(f"__{flag}_hit"), F.lit(False)).alias(flag)
    )


def null_spread_key(c: Column) -> Column:
    """A sheet row's join key that spreads NULLs: a filled value becomes ``v`` +
    value (as the parent keys are written), a NULL becomes ``n`` + a hash of the row,
    which matches nothing.  Rows with a NULL key (often most rows, for an optional
    column) are then hashed across all partitions of a shuffle join instead of all
    landing in the one partition of NULL."""
    row = F.xxhash64(F.col("file_id"), F.col("row_no"))
    return F.when(c.isNull(), F.concat(F.lit("n"), row.cast("string"))).otherwise(
        F.concat(F.lit("v"), c)
    )


def sheet_presence(wb: Workbooks, sheets: Sequence[str]) -> DataFrame:
    """Per submission, ``has_<sheet>`` for each listed sheet: true when the submission
    has at least one row (blank rows included) in that sheet table."""
    frames = [
        wb.table(s).select("file_id").distinct().withColumn("__sheet", F.lit(s)) for s in sheets
    ]
    ids = frames[0]
    for f in frames[1:]:
        ids = ids.unionByName(f)
    files = wb.files().select("file_id", _SUB)
    per_sub = ids.join(files, "file_id").groupBy(_SUB).agg(
        *[F.max(F.col("__sheet") == F.lit(s)).alias(f"has_{s}") for s in sheets]
    )
    return per_sub


def mark_presence(df: DataFrame, wb: Workbooks, sheets: Sequence[str]) -> DataFrame:
    """Add ``has_<sheet>`` columns (false when the submission has no such rows)."""
    pres = sheet_presence(wb, sheets).withColumnRenamed(_SUB, "__pres_s")
    joined = df.join(pres, F.col(_SUB) == F.col("__pres_s"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"has_{s}"), F.lit(False)).alias(f"has_{s}") for s in sheets],
    )


def mark_in_picklist(df: DataFrame, values: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the column's value is one of the picklist values.

    The picklist is shared by all submissions and small, so Spark broadcasts it by itself."""
    vals = values.groupBy(F.col("value").alias(f"__{flag}_v")).agg(F.lit(True).alias(f"__{flag}_hit"))
    joined = df.join(vals, F.col(column) == F.col(f"__{flag}_v"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col(f"__{flag}_hit"), F.lit(False)).alias(flag)
    )
