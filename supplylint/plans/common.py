"""Shared building blocks of the per-sheet query plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.context import Workbooks
from ..operators.lookups import mark_found
from ..operators.rules import Suite

KEEP = ("submission_id", "file_id", "row_no")

SuiteBuilder = Callable[[Workbooks], Suite]


def rule_findings(
    spark: SparkSession,
    base: str,
    sheet: str,
    build: SuiteBuilder,
    keys: Sequence[str] | None = None,
    severity: bool = False,
    keep: Sequence[str] = KEEP,
    with_sheet: bool = False,
) -> DataFrame:
    """Findings of the selected rules of one sheet, one row per row and rule."""
    wb = Workbooks(spark, base)
    out = build(wb).findings(wb.rows(sheet), keys, keep, severity)
    if with_sheet:
        out = out.select(F.lit(sheet).alias("sheet"), *out.columns)
    return out


def tier_one_names(wb: Workbooks) -> DataFrame:
    """Partner rows whose tier_level, trimmed of spaces, is exactly ``1``."""
    return wb.rows("partners").where(F.trim(F.col("tier_level")) == F.lit("1"))


def mark_tier_one(df: DataFrame, wb: Workbooks, column: str, flag: str) -> DataFrame:
    """Add ``flag``: the column names a tier-1 partner of the row's submission."""
    return mark_found(df, tier_one_names(wb), [column], ["partner_name"], flag)

