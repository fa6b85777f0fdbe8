"""Product checks, defaults and revenue harmonisation.

A product row gives a product's six hierarchy levels, quarterly revenue, weeks of
finished-goods stock and other quarterly figures.  Money cells may carry ``$`` and
``,``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..operators.context import Workbooks, order_key
from ..operators.groups import join_group_stats, mark_conflicts, mark_repeats
from ..operators.rules import ERROR, WARNING, Rule, Suite
from .common import rule_findings

QUARTERS = ("revenue_q1", "revenue_q2", "revenue_q3", "revenue_q4")
HIERARCHY = tuple(f"product_hierarchy_level_{i}" for i in range(1, 7))
REVENUE_LIMIT = 10**12


def products_suite(wb: Workbooks) -> Suite:
    c = F.col
    rules = [
        Rule("product_name_blank", ERROR, c("product_name").isNull()),
        Rule("revenue_not_provided", WARNING, c("revenue_q1").isNull()),
        Rule("fg_inventory_invalid", ERROR, ~V.whole_in("fg_inventory_weeks", 1, 52)),
        *[
            Rule(
                f"{q}_invalid",
                ERROR,
                c(q).isNotNull() & ~V.is_amount(q, 0, REVENUE_LIMIT),
            )
            for q in QUARTERS
        ],
        Rule("duplicate_product_tab", WARNING, c("product_repeat"), ("product_repeat",)),
        *[
            Rule(f"{q}_multiple", WARNING, c(f"{q}_conflict"), ("revenue_conflicts",))
            for q in QUARTERS
        ],
    ]
    helpers = {
        "product_repeat": lambda df, base: mark_repeats(
            df, ["product_name", *HIERARCHY], "product_repeat", source=base
        ),
        "revenue_conflicts": lambda df, base: mark_conflicts(
            df, ["product_name"], {f"{q}_conflict": F.col(q) for q in QUARTERS}, "revenue_conflicts", source=base
        ),
    }
    return Suite("products", rules, helpers)


def validate_products(spark: SparkSession, base: str) -> DataFrame:
    """All product rules: one row per product row and rule that fires."""
    return rule_findings(spark, base, "products", products_suite, severity=True)


def duplicate_products_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """Repeated (name, hierarchy) product rows after the first."""
    return rule_findings(spark, base, "products", products_suite, ["duplicate_product_tab"])


def conflicting_product_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Rows of products given with different revenue texts for a quarter."""
    return rule_findings(
        spark, base, "products", products_suite, [f"{q}_multiple" for q in QUARTERS]
    )


def fg_inventory_invalid(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose weeks of finished-goods stock are missing or not whole in 1..52."""
    return rule_findings(spark, base, "products", products_suite, ["fg_inventory_invalid"])


def revenue_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Filled quarterly revenue that is not an amount in [0, 10^12)."""
    return rule_findings(
        spark, base, "products", products_suite, [f"{q}_invalid" for q in QUARTERS]
    )


def fill_revenue_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Products as loaded, with a missing first-quarter revenue defaulted to ``1``."""
    c = F.col
    miss = c("revenue_q1").isNull()
    return (
        Workbooks(spark, base)
        .table("products")
        .select(
            "file_id",
            "row_no",
            F.when(miss, F.lit("1")).otherwise(c("revenue_q1")).alias("revenue_q1"),
            "revenue_q2",
            "revenue_q3",
            "revenue_q4",
            miss.alias("defaulted"),
        )
    )


def harmonize_product_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Every row of a named product takes the four revenue texts of its first row."""
    first = F.min(F.struct(order_key().alias("o"), *[F.col(q) for q in QUARTERS]))
    df = join_group_stats(
        Workbooks(spark, base).rows("products"),
        ["product_name"],
        {"__first": first},
        where=F.col("product_name").isNotNull(),
        null_safe=False,
        tag="harm",
    )
    named = F.col("product_name").isNotNull()
    return df.select(
        "file_id",
        "row_no",
        *[F.when(named, F.col(f"__first.{q}")).otherwise(F.col(q)).alias(q) for q in QUARTERS],
    )
