"""Sheet files as CSV with a header row.

Cells are text exactly as typed, so CSV must keep quotes, commas, embedded newlines,
leading and trailing spaces and non-ASCII letters.  Writing quotes cells where needed
and escapes quotes by doubling them; reading uses an explicit all-text schema (no
inference), the same quoting rules, and multi-line records.  Multi-line files cannot
be split, so read parallelism comes from the number of files, one per sheet file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def write_csv_per_file(df: DataFrame, path: str, key: str = "file_id") -> None:
    """Write one header CSV folder per value of ``key`` (``path/key=<value>/``), each
    holding a single file: rows are hash-partitioned by key so that one task writes
    each folder."""
    (
        df.repartition(key)
        .sortWithinPartitions(key, "row_no")
        .write.mode("error")
        .options(**CSV_OPTIONS)
        .partitionBy(key)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "error", partition_by: str | None = None) -> None:
    """Write a table as header CSV files with the same quoting rules, in one folder per
    value of ``partition_by`` if given.  Files in name order keep the order of the rows."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str], key: str | None = "file_id") -> DataFrame:
    """Read header CSV files as text columns; a missing path raises.  With ``key``,
    the folder name ``key=<value>`` supplies that column as a bigint."""
    schema = text_schema(columns)
    reader = spark.read.options(**CSV_OPTIONS).schema(
        T.StructType(schema.fields + ([T.StructField(key, T.LongType(), True)] if key else []))
    )
    return reader.csv(path)


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str], key: str = "file_id") -> DataFrame:
    """A sheet table read back from per-file CSV folders, with file_id and row_no as
    bigint and every other cell as text."""
    df = read_csv(spark, path, ["row_no", *columns], key=key)
    return df.select(F.col(key).cast("long").alias(key), F.col("row_no").cast("long").alias("row_no"), *columns)
