"""Reading the landed tables.

The landed data is a folder of Parquet tables: ``landed_files`` (one row per sheet file
cut from an uploaded workbook), the ten sheet tables with every cell as text, and
``picklists``.  Reading is lazy: each call returns a DataFrame whose scan Catalyst
prunes to the columns and filters the query needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..catalog import SHEET_COLUMNS

# Schemas of the landed tables, given up front so that reading never has to open files
# to infer them (on a folder of many files that is a job of its own).
LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("submission_id", T.StringType()),
        T.StructField("sender_id", T.StringType()),
        T.StructField("workbook_name", T.StringType()),
        T.StructField("source_sheet", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
PICKLISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def sheet_schema(sheet: str) -> T.StructType:
    """file_id and row_no as bigint, every other column as text."""
    return T.StructType(
        [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in SHEET_COLUMNS[sheet]]
    )


def table_schema(name: str) -> T.StructType | None:
    if name == "landed_files":
        return LANDED_FILES_SCHEMA
    if name == "picklists":
        return PICKLISTS_SCHEMA
    if name in SHEET_COLUMNS:
        return sheet_schema(name)
    return None


def table_path(base: str, name: str) -> str:
    """Location of one table under a data folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    schema = table_schema(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base, name))
