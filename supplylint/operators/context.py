"""Sheet rows in the context of their submission.

A sheet row only names its file.  Its submission, its sender and the continuation
number of its tab come from ``landed_files``.  Every check compares rows of one
submission, and every "first" or "earlier" row is defined by the order
(continuation number, row_no, file_id) within a submission and sheet.

``landed_files`` may log a file twice with identical rows, so it is reduced to one row
per ``file_id`` before it is joined.  The join is an equi-join on ``file_id``; the file
log holds one row per sheet file, far fewer than sheet rows, and adaptive execution
turns the join into a broadcast when the measured size of that side allows it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SHEET_COLUMNS, SHEETS, TAB_TO_SHEET
from ..sources.tables import read_table

# A trailing "(n)" continuation suffix, n a positive whole number.
CONTINUATION_PATTERN = r"\(([0-9]{1,9})\)\z"

ORDER_COLUMNS = ("part_no", "row_no", "file_id")


def continuation_number(source_sheet: Column) -> Column:
    """n of a trailing ``(n)`` in a tab name (n ≥ 1), else 1."""
    n = F.regexp_extract(source_sheet, CONTINUATION_PATTERN, 1)
    v = F.when(n != F.lit(""), n.try_cast("int"))
    return F.when(v >= F.lit(1), v).otherwise(F.lit(1))


def base_tab(source_sheet: Column) -> Column:
    """The tab name without a trailing ``(n)`` continuation suffix (n ≥ 1)."""
    n = F.regexp_extract(source_sheet, CONTINUATION_PATTERN, 1)
    has = (n != F.lit("")) & (n.try_cast("int") >= F.lit(1))
    return F.when(has, F.regexp_replace(source_sheet, CONTINUATION_PATTERN, "")).otherwise(
        source_sheet
    )


def tab_sheet(source_sheet: Column) -> Column:
    """The sheet a tab carries, or NULL for an unrelated tab."""
    mapping = F.create_map(*[F.lit(x) for kv in TAB_TO_SHEET.items() for x in kv])
    return F.element_at(mapping, base_tab(source_sheet))


def distinct_files(landed: DataFrame) -> DataFrame:
    """``landed_files`` with a file logged twice counted once, plus its tab's sheet and
    continuation number.

    This is an explicit aggregate, since Spark rewrites each ``dropDuplicates`` of a plan by
    itself and then takes equal ones for different: a plan over all sheets would broadcast
    the file log once per join, and the driver would hold all these copies."""
    others = [F.first(c).alias(c) for c in landed.columns if c != "file_id"]
    return landed.groupBy("file_id").agg(*others).select(
        *landed.columns,
        continuation_number(F.col("source_sheet")).alias("part_no"),
        tab_sheet(F.col("source_sheet")).alias("tab_sheet"),
    )


def order_key(prefix: str = "") -> Column:
    """The row order within a submission and sheet, as one comparable struct."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ORDER_COLUMNS])


@dataclass
class Workbooks:
    """Lazy access to the landed tables of one data folder.

    ``rows(sheet)`` gives a sheet's rows with ``submission_id`` and ``part_no``
    attached; tables are read once per instance and reused by every query built on
    it, so Catalyst sees one scan per table in a combined plan."""

    spark: SparkSession
    base: str
    landed: DataFrame | None = None
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def files(self) -> DataFrame:
        """The file log, one row per file.  When the instance was given its own
        ``landed`` frame (files that have arrived so far), only those files count and
        sheet rows of other files are left out."""
        key = "__files"
        if key not in self._cache:
            log = self.landed if self.landed is not None else self.table("landed_files")
            self._cache[key] = distinct_files(log)
        return self._cache[key]

    def rows(self, sheet: str, extra_file_columns: tuple[str, ...] = ()) -> DataFrame:
        """Every row of a sheet table with its submission and continuation number.

        The result keeps all rows of the table (blank and repeated rows included); a row
        whose file is not logged keeps a NULL submission."""
        key = ("__rows", sheet, tuple(extra_file_columns))
        if key not in self._cache:
            cols = ("file_id", "submission_id", "part_no") + tuple(extra_file_columns)
            files = self.files().select(*cols)
            how = "left" if self.landed is None else "inner"
            self._cache[key] = self.table(sheet).join(files, "file_id", how)
        return self._cache[key]

    def picklist(self, list_name: str) -> DataFrame:
        """Distinct allowed values of one picklist, a small table of fixed size."""
        key = ("__picklist", list_name)
        if key not in self._cache:
            self._cache[key] = (
                self.table("picklists")
                .where(F.col("list_name") == F.lit(list_name))
                .select("value")
                .distinct()
            )
        return self._cache[key]


def data_columns(sheet: str) -> tuple[str, ...]:
    return SHEET_COLUMNS[sheet]


def is_blank_row(sheet: str) -> Column:
    """True when every cell of a sheet row other than file_id and row_no is NULL."""
    return F.coalesce(*[F.col(c) for c in SHEET_COLUMNS[sheet]]).isNull()


def all_sheet_rows(wb: Workbooks, columns: tuple[str, ...] = ()) -> DataFrame:
    """The rows of all ten sheets in one frame: sheet, file_id, row_no and, per row,
    the listed expressions evaluated on its own sheet (``blank`` is supported)."""
    frames = []
    for s in SHEETS:
        sel = [F.lit(s).alias("sheet"), F.col("file_id"), F.col("row_no")]
        if "blank" in columns:
            sel.append(is_blank_row(s).alias("blank"))
        frames.append(wb.table(s).select(*sel))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
