"""Building blocks for rules: the row predicates and table operations that the sheet
suites are made of, exposed for user-defined rules and ad hoc checks.

Every predicate returns a Boolean Column that is true for a violating row (a NULL
result is not a violation), so it can be given to :class:`~supplylint.operators.rules.Rule`
directly.  Table operations take and return DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import values as V
from .context import order_key


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(column: str) -> Column:
    """The column is NULL."""
    return F.col(column).isNull()


def any_present(columns: Sequence[str]) -> Column:
    """All listed columns are NULL."""
    return F.coalesce(*[F.col(c) for c in columns]).isNull()


def required_if(columns: Sequence[str], when: Column) -> Column:
    """The condition holds and all listed columns are NULL."""
    return when & any_present(columns)


def forbidden_if(column: str, when: Column) -> Column:
    """The condition holds and the column is filled."""
    return when & F.col(column).isNotNull()


def in_list(column: str, allowed: Sequence[str], null_fails: bool = False) -> Column:
    """The value is not exactly one of ``allowed`` (a NULL fails only with
    ``null_fails``)."""
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
    return (F.col(column).isNull() | bad) if null_fails else bad


def columns_differ(a: str, b: str) -> Column:
    """Both are filled and equal (so they should have differed)."""
    return F.col(a) == F.col(b)


def less_than(a: str, b: str) -> Column:
    """Both are numbers and ``a`` is not below ``b``."""
    return F.coalesce(V.number_order(a) >= V.number_order(b), F.lit(False))


def pattern(column: str, regex: str) -> Column:
    """A filled value does not match the whole anchored pattern."""
    return F.col(column).isNotNull() & ~F.col(column).rlike(f"^(?:{regex})\\z")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical snake-case form; raise on a collision."""

    def canon(name: str) -> str:
        s = name.lower().replace("#", " number ")
        s = re.sub("[^a-z0-9]+", "_", s)
        return s.strip("_")

    names = [canon(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)


def union_sheets(frames: Sequence[DataFrame], strict: bool = True) -> DataFrame:
    """UNION ALL by column name, in the first frame's column order.  ``strict``
    requires equal column sets; otherwise later frames' extra columns are dropped and
    their missing columns read as NULL."""
    first = frames[0]
    cols = first.columns
    out = []
    for f in frames:
        if strict and set(f.columns) != set(cols):
            raise ValueError(f"column sets differ: {sorted(set(f.columns) ^ set(cols))}")
        out.append(f.select(*[F.col(c) if c in f.columns else F.lit(None).cast("string").alias(c) for c in cols]))
    return reduce(DataFrame.unionByName, out)


def drop_blank_rows(df: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """Rows with at least one filled data cell."""
    return df.where(F.coalesce(*[F.col(c) for c in data_columns]).isNotNull())


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """One row per (submission, subset), the earliest in source order (the frame needs
    part_no, row_no and file_id): a deterministic deduplication by partial aggregation
    of the earliest row, so a hot key is reduced before the shuffle."""
    others = [c for c in df.columns if c not in ("submission_id", *subset)]
    earliest = F.min(F.struct(order_key().alias("__o"), *[F.col(c) for c in others]))
    return (
        df.groupBy("submission_id", *subset)
        .agg(earliest.alias("__row"))
        .select("submission_id", *subset, *[F.col(f"__row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def attach_column(df: DataFrame, values: DataFrame, name: str, key: Sequence[str] = ("file_id", "row_no")) -> DataFrame:
    """Add column ``name`` from (key..., value) pairs; rows without a value get ''."""
    vals = values.select(*key, F.col("value").alias(name))
    return df.join(vals, list(key), "left").withColumn(name, F.coalesce(F.col(name), F.lit("")))
