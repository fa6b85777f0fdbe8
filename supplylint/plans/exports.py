"""Whole sheets written out in a stated order: merged continuation tabs as CSV, and part
sourcing with the rank of every source."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SHEET_COLUMNS, SHEETS
from ..functions import values as V
from ..operators.checks import attach_column, union_sheets
from ..operators.context import ORDER_COLUMNS, Workbooks
from ..operators.numbering import SortKey, rank_rows, sort_rows
from ..session import ensure_checkpoint_dir
from ..sources.csv import write_csv
from .submissions import default_table


def sheet_files(wb: Workbooks) -> DataFrame:
    """Every file with rows: file_id, the sheet whose table has them, and their number."""
    counts = [wb.table(s).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("sheet"), "file_id", "rows") for s in SHEETS]
    return union_sheets(counts)


def merged_tabs(wb: Workbooks) -> tuple[DataFrame, DataFrame]:
    """What becomes of the continuation tabs of every submission and sheet.

    Returns the files that are merged (submission_id, sheet, file_id), and per submission and
    sheet the number of tabs before the first gap in their numbering, the headers that
    some of them lack, whether they can be merged (no such header), and their rows."""
    key = ["submission_id", "sheet"]
    files = sheet_files(wb).join(wb.files().select("file_id", "submission_id", "part_no", "headers"), "file_id").checkpoint()
    numbers = files.groupBy(*key).agg(F.collect_set("part_no").alias("numbers"))
    gap = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("numbers") + 1), "numbers"))
    kept = files.join(numbers.select(*key, gap.alias("gap")), key).withColumn("kept", F.col("part_no") < F.col("gap"))
    tabs = kept.groupBy(*key).agg(F.count(F.when(F.col("kept"), 1)).alias("tabs"), F.coalesce(F.sum(F.when(F.col("kept"), F.col("rows"))), F.lit(0)).alias("rows"))
    headers = kept.where("kept").select(*key, F.explode(F.array_distinct(F.array_compact("headers"))).alias("header"))
    lacking = (
        headers.groupBy(*key, "header").agg(F.count(F.lit(1)).alias("found")).join(tabs, key).where("found < tabs")
        .groupBy(*key).agg(F.sort_array(F.collect_list("header")).alias("unmatched_headers"))
    )
    merged = F.col("unmatched_headers").isNull()
    report = tabs.join(lacking, key, "left").select(
        *key, "tabs", merged.alias("merged"), F.coalesce("unmatched_headers", F.array().cast("array<string>")).alias("unmatched_headers"),
        F.when(merged, F.col("rows")).otherwise(0).alias("rows"),
    )
    return kept.where("kept").join(report.where("merged"), key, "left_semi").select(*key, "file_id"), report


def export_merged_sheets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge each sheet's continuation tabs and write them as CSV with a header; returns one
    row per submission and sheet.

    The files of ``out/<sheet>/submission_id=<id>``, read in the order of their names, hold
    the rows in source order; null and empty cells look alike.  A sheet whose tabs have different headers leaves no file.
    ``out`` must be new."""
    ensure_checkpoint_dir(spark)
    out = out or os.path.join(default_table(spark, base, "merged_sheets"), uuid.uuid4().hex)
    wb = Workbooks(spark, base)
    files, report = merged_tabs(wb)
    files, report = files.checkpoint(), report.checkpoint()
    for sheet in SHEETS:
        chosen = files.where(F.col("sheet") == sheet).select("file_id")
        rows = wb.rows(sheet).join(chosen, "file_id", "left_semi")
        source_order: list[SortKey] = [(c, "asc") for c in ("submission_id", *ORDER_COLUMNS)]
        write_csv(sort_rows(rows, source_order).select("submission_id", *SHEET_COLUMNS[sheet]), os.path.join(out, sheet), partition_by="submission_id")
    return report


#: The preferred source of a part: the largest share, then the lowest spend, then the name.
PREFERENCE: tuple[tuple[str, str], ...] = (("split", "desc"), ("annual_spend_on_partner_part", "asc"), ("partner_name", "asc"))


def rank_part_sources(spark: SparkSession, base: str, by: Sequence[tuple[str, str]] = PREFERENCE, out: str | None = None) -> DataFrame:
    """Rank every part's sourcing rows by several columns, each with its direction, and write
    the sourcing sheet with that ``preference``, sorted by submission, part and rank.

    ``split`` and ``annual_spend_on_partner_part`` compare as numbers, other columns as text;
    cells without a number come last, and ties keep their source order.  Returns file_id,
    row_no and preference (empty where the row names no part) of the written rows."""
    ensure_checkpoint_dir(spark)
    out = out or os.path.join(default_table(spark, base, "ranked_sources"), uuid.uuid4().hex)
    rows = Workbooks(spark, base).rows("sourcing")
    numbers = {"split": V.number_order("split"), "annual_spend_on_partner_part": V.number_order(V.strip_money("annual_spend_on_partner_part"))}
    order = [*((numbers.get(c, c), direction) for c, direction in by), *((c, "asc") for c in ORDER_COLUMNS)]
    columns = dict.fromkeys(["submission_id", "part_number", *ORDER_COLUMNS, *(c for c, _ in by)])
    ranked = rank_rows(rows.where(F.col("part_number").isNotNull()).select(*columns), ["submission_id", "part_number"], order)
    full = attach_column(rows, ranked.withColumn("value", F.col("position").cast("string")), "preference")
    position = F.col("preference").try_cast("long")
    final = sort_rows(full, [("submission_id", "asc"), ("part_number", "asc"), (position, "asc"), *((c, "asc") for c in ORDER_COLUMNS)])
    final.drop("part_no").write.mode("error").parquet(out)
    return spark.read.parquet(out).select("file_id", "row_no", "preference")
