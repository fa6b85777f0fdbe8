"""Clean tables for use downstream: sourcing lines, and the valid rows of every sender's
current submission.  What cannot be loaded is written apart, for correction."""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SHEET_COLUMNS, SHEETS
from ..functions import values as V
from ..operators.checks import union_sheets
from ..operators.context import Workbooks, is_blank_row, order_key
from ..operators.rules import ERROR
from ..session import ensure_checkpoint_dir
from .combined import SUITES
from .sourcing import SCORES
from .submissions import current_submissions, default_table, replace_partitions, stored
from .workbooks import joined_messages, rule_messages

LINE = ("part_number", "partner_name", "partner_part_number")


def sourcing_lines(rows: DataFrame) -> DataFrame:
    """One row per part, partner and partner part.  Descriptions follow the first row of the
    part, spends that of the partner part, and each score is the greatest valid one."""
    key = ["submission_id", *LINE]

    def score(column: str) -> Column:
        value = V.to_decimal(column, 2)
        return F.max(F.when((value >= 1) & (value <= 10), value)).cast("decimal(4,2)")

    first = F.min_by(F.struct("description", "annual_spend_on_partner_part", "supply_chain_mapping_required"), order_key())
    lines = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), first.alias("first"), *(score(s).alias(f"score_{i}") for i, s in enumerate(SCORES, 1)))

    def settled(by: str, column: str) -> DataFrame:
        value = F.struct(F.min_by(column, order_key()).alias("v")).alias(f"of_{by}")
        return rows.where(F.col(by).isNotNull()).groupBy("submission_id", by).agg(value)

    lines = lines.join(settled("part_number", "description"), ["submission_id", "part_number"], "left")
    lines = lines.join(settled("partner_part_number", "annual_spend_on_partner_part"), ["submission_id", "partner_part_number"], "left")
    pick = lambda by, column: F.when(F.col(by).isNull(), F.col(f"first.{column}")).otherwise(F.col(f"of_{by}.v"))
    return lines.select(
        *key,
        "rows",
        pick("part_number", "description").alias("description"),
        pick("partner_part_number", "annual_spend_on_partner_part").alias("annual_spend"),
        F.when(F.col("part_number").isNull(), "false").otherwise(F.col("first.supply_chain_mapping_required")).alias("supply_chain_mapping_required"),
        *(f"score_{i}" for i in range(1, len(SCORES) + 1)),
    )


def load_sourcing_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write part sourcing as lines to ``out/lines``, and the rows that identify no part,
    unchanged, to ``out/quarantine``.  ``out`` must be new.  Returns the lines."""
    out = out or os.path.join(default_table(spark, base, "sourcing_lines"), uuid.uuid4().hex)
    rows = Workbooks(spark, base).rows("sourcing")
    part, partner, partner_part = (F.col(c).isNull() for c in LINE)
    unknown = part & (partner | partner_part)
    rows.where(unknown).drop("part_no").write.mode("error").parquet(os.path.join(out, "quarantine"))
    sourcing_lines(rows.where(~unknown)).write.mode("error").parquet(os.path.join(out, "lines"))
    return spark.read.parquet(os.path.join(out, "lines"))


@dataclass
class CleanWorkbooks(Workbooks):
    """Workbooks whose sheets hold only the given rows, so that no check sees others."""

    def keep(self, sheet: str, rows: DataFrame) -> None:
        self._cache[sheet] = rows.select("file_id", "row_no", *SHEET_COLUMNS[sheet])


# Columns loaded as numbers; ``money`` may carry currency signs and separators.
NUMBERS = re.compile(r"score(_\d)?$|^split$|^revenue_split$|recovery_time$|bring_up_time$|lead_time$|^tier_level$|^fg_inventory_weeks$")
MONEY = re.compile(r"^(revenue|bi_income|operating_profit)_q\d$|^annual_spend|^demand_|^inventory_")


def typed(column: str) -> Column:
    """A cell as it is loaded: numbers as exact decimals, all else as text."""
    if MONEY.search(column):
        return V.to_decimal(V.strip_money(column), 6).alias(column)
    return (V.to_decimal(column, 6) if NUMBERS.search(column) else F.col(column)).alias(column)


def marked_drops(wb: Workbooks, sheet: str, current: DataFrame) -> DataFrame:
    """The current submissions' rows of a sheet, with ``dropped``: blank, equal to an earlier
    row of the same file, or in a tab after a gap in the numbering."""
    columns = SHEET_COLUMNS[sheet]
    rows = wb.rows(sheet).join(current.select("submission_id", "sender_id"), "submission_id")
    numbers = rows.groupBy("submission_id").agg(F.collect_set("part_no").alias("numbers"))
    gap = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("numbers") + 1), "numbers")).alias("gap")
    content = F.sha2(F.to_json(F.struct(*columns)), 256).alias("content")
    firsts = rows.select("file_id", "row_no", content).groupBy("file_id", "content").agg(F.min("row_no").alias("row_no"))
    firsts = firsts.select("file_id", "row_no", F.lit(True).alias("first"))
    marked = rows.join(numbers.select("submission_id", gap), "submission_id").join(firsts, ["file_id", "row_no"], "left")
    dropped = is_blank_row(sheet) | F.col("first").isNull() | (F.col("part_no") > F.col("gap"))
    return marked.select("sender_id", "submission_id", "part_no", "file_id", "row_no", *columns, dropped.alias("dropped"))


def load_validated_submissions(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Load the valid rows of every sender's current submission, one table per sheet.

    ``table/loaded/<sheet>`` gets the rows without errors, with typed numbers, a first-quarter
    revenue of 1 where there is none, and a partner for every name that only the site list
    has.  ``table/held_back/<sheet>`` gets the rows with errors as they are, with their
    messages.  A sender's older rows leave both; a rerun over the same input changes nothing.
    Returns, per sender and sheet with rows, how many there are, were dropped as blank,
    repeated or out of sequence, were held back, and were loaded."""
    ensure_checkpoint_dir(spark)
    table = table or default_table(spark, base, "validated_submissions")
    wb = Workbooks(spark, base)
    current = current_submissions(wb).select("sender_id", "submission_id").checkpoint()
    clean, marked = CleanWorkbooks(spark, base), {}
    for sheet in SHEETS:
        marked[sheet] = marked_drops(wb, sheet, current).checkpoint()
        clean.keep(sheet, marked[sheet].where("NOT dropped"))
    messages, counts = rule_messages(wb), []
    names_on_sites = marked["sites"].where("NOT dropped AND partner_name IS NOT NULL").select("sender_id", "submission_id", "partner_name").distinct()
    for sheet in SHEETS:
        columns = SHEET_COLUMNS[sheet]
        df, rules = SUITES[sheet](clean).flags(clean.rows(sheet))
        fired = F.array_compact(F.array(*[F.when(r.condition, F.lit(r.key)) for r in rules]))
        checked = df.select("submission_id", "file_id", "row_no", *columns, fired.alias("fired"), F.lit(sheet).alias("sheet")).join(messages, "sheet", "left")
        checked = checked.withColumn("errors", joined_messages(F.col("fired"), ERROR)).drop("sheet", "fired", "messages").join(current, "submission_id").checkpoint()
        held, good = checked.where("errors IS NOT NULL"), checked.where("errors IS NULL").drop("errors")
        loaded = good.select("sender_id", "submission_id", "file_id", "row_no", *map(typed, columns))
        if sheet == "products":
            loaded = loaded.withColumn("revenue_q1", F.coalesce("revenue_q1", F.lit(1).cast("decimal(38,6)")))
        if sheet == "partners":
            listed = marked["partners"].where("NOT dropped").select("submission_id", "partner_name")
            loaded = loaded.unionByName(names_on_sites.join(listed, ["submission_id", "partner_name"], "left_anti"), allowMissingColumns=True)
        # a sender without rows gets one with its name only, which clears older rows
        for name, rows in (("loaded", loaded), ("held_back", held)):
            replace_partitions(rows.drop("sender_id").join(current, "submission_id", "right"), "sender_id", os.path.join(table, name, sheet))
        all_rows = marked[sheet].groupBy("sender_id", "submission_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if("dropped").alias("dropped"))
        errors = held.groupBy("submission_id").agg(F.count(F.lit(1)).alias("held_back"))
        counts.append(all_rows.join(errors, "submission_id", "left").na.fill(0, ["held_back"]).withColumn("sheet", F.lit(sheet)))
    loaded_rows = F.col("rows") - F.col("dropped") - F.col("held_back")
    return union_sheets(counts).select("sender_id", "sheet", "submission_id", "rows", "dropped", "held_back", loaded_rows.alias("loaded"))


def read_loaded(spark: SparkSession, table: str, sheet: str, name: str = "loaded") -> DataFrame:
    """The stored rows of a sheet, or with ``held_back`` those that await correction."""
    kinds = ", ".join(f"{c} {'decimal(38,6)' if name == 'loaded' and (MONEY.search(c) or NUMBERS.search(c)) else 'string'}" for c in SHEET_COLUMNS[sheet])
    rows = stored(spark, os.path.join(table, name, sheet), f"submission_id string, file_id long, row_no long, {kinds}, errors string, sender_id string")
    # cells have several types here, so each is tested in its own
    filled = F.exists(F.array(*[F.col(c).isNotNull() for c in SHEET_COLUMNS[sheet]]), lambda c: c)
    return rows.where(F.col("file_id").isNotNull() | filled)
