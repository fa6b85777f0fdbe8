"""Sheets as SQL views, for users who write checks in SQL.

Each sheet is registered under a safe name (a prefix plus the sheet name, so views of
different jobs do not clash), optionally cached, and dropped again when the block ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def view_name(prefix: str, sheet: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", f"{prefix}_{sheet}")


@contextmanager
def registered_sheets(
    spark: SparkSession, sheets: Mapping[str, DataFrame], prefix: str, cache: bool = False
) -> Iterator[dict[str, str]]:
    """Register each sheet as a temporary view; yields sheet -> view name."""
    names = {}
    try:
        for sheet, df in sheets.items():
            name = view_name(prefix, sheet)
            df.createOrReplaceTempView(name)
            if cache:
                spark.catalog.cacheTable(name)
            names[sheet] = name
        yield names
    finally:
        for name in names.values():
            if cache:
                spark.catalog.uncacheTable(name)
            spark.catalog.dropTempView(name)
