"""Supply network views: partner tier chains, site-link reach and sole-sourcing
exposure of products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..operators.context import Workbooks, order_key
from ..operators.graphs import distance_to_sinks, reach_counts
from ..session import ensure_checkpoint_dir
from .products import QUARTERS


def partner_tier_chains(spark: SparkSession, base: str) -> DataFrame:
    """Per submission and partner: the fewest steps up the higher-tier chain to a
    partner with no named parent (NULL when every chain runs into a cycle)."""
    ensure_checkpoint_dir(spark)
    partners = Workbooks(spark, base).rows("partners")
    names = partners.where(F.col("partner_name").isNotNull()).select(
        "submission_id", F.col("partner_name").alias("v")
    ).distinct()
    edges = partners.where(
        F.col("partner_name").isNotNull() & F.col("higher_tier_partner").isNotNull()
    ).select("submission_id", F.col("partner_name").alias("src"), F.col("higher_tier_partner").alias("dst"))
    depth = distance_to_sinks(edges, names)
    return names.join(depth, ["submission_id", "v"], "left").select(
        "submission_id", F.col("v").alias("partner_name"), F.col("depth").cast("int").alias("depth")
    )


def site_link_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per submission and origin site: how many other sites its links reach, directly
    or through other sites, and whether it lies on a cycle."""
    ensure_checkpoint_dir(spark)
    links = Workbooks(spark, base).rows("site_links")
    edges = links.where(
        F.col("from_site_number").isNotNull() & F.col("to_site_number").isNotNull()
    ).select("submission_id", F.col("from_site_number").alias("src"), F.col("to_site_number").alias("dst"))
    return reach_counts(edges).withColumnRenamed("src", "site_number")


def first_revenue(wb: Workbooks) -> DataFrame:
    """Per submission and product: the annual revenue of its first product row, in the two
    parts of ``sum_parts`` (revenue and revenue_rest)."""
    quarters = [V.sum_parts(V.strip_money(F.col(f"__first.{q}"))) for q in QUARTERS]
    head, tail = (reduce(lambda a, b: a + b, (F.coalesce(part, F.lit(0)) for part in parts)) for parts in zip(*quarters))
    return (
        wb.rows("products")
        .where(F.col("product_name").isNotNull())
        .groupBy("submission_id", "product_name")
        .agg(F.min(F.struct(order_key().alias("o"), *[F.col(q) for q in QUARTERS])).alias("__first"))
        .select("submission_id", "product_name", head.cast("decimal(38,6)").alias("revenue"), tail.cast("decimal(38,30)").alias("revenue_rest"))
    )


def sole_source_revenue_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per product of the bills of materials: its distinct parts, those bought from
    exactly one partner, and the annual revenue of its first product row."""
    wb = Workbooks(spark, base)
    partners_per_part = (
        wb.rows("sourcing")
        .where(F.col("part_number").isNotNull() & F.col("partner_name").isNotNull())
        .groupBy("submission_id", "part_number")
        .agg(F.count_distinct("partner_name").alias("__partners"))
    )
    parts = (
        wb.rows("bom")
        .where(F.col("product_name").isNotNull())
        .select("submission_id", "product_name", "part_number")
        .distinct()
        .join(partners_per_part, ["submission_id", "part_number"], "left")
        .groupBy("submission_id", "product_name")
        .agg(
            F.count("part_number").alias("parts"),
            F.count(F.when(F.col("__partners") == F.lit(1), F.lit(1))).alias("sole_source_parts"),
        )
    )
    return parts.join(first_revenue(wb), ["submission_id", "product_name"], "left").select(
        "submission_id", "product_name", "parts", "sole_source_parts",
        F.when(F.col("revenue").isNotNull(), V.rounded_sum(F.col("revenue"), F.col("revenue_rest"))).alias("revenue"),
    )


def site_disruption_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per submission and site: the partner parts made there, the customer parts and
    products that need them, and the revenue of those products.

    Every step keeps distinct keys only, so repeated rows neither count nor multiply."""
    wb = Workbooks(spark, base)
    site, pair = ["submission_id", "site_number"], ["partner_name", "partner_part_number"]
    made = wb.rows("part_sites").where(F.col("site_number").isNotNull()).select(*site, *pair).distinct()
    bought = wb.rows("sourcing").select("submission_id", *pair, "part_number").dropna().distinct()
    used = wb.rows("bom").select("submission_id", "part_number", "product_name").dropna().distinct()
    parts = made.join(bought, ["submission_id", *pair]).select(*site, "part_number").distinct()
    products = parts.join(used, ["submission_id", "part_number"]).select(*site, "product_name").distinct()
    at_risk = products.join(first_revenue(wb), ["submission_id", "product_name"], "left")
    counts = [
        made.groupBy(*site).agg(F.count(F.when(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull(), F.lit(1))).alias("partner_parts")),
        parts.groupBy(*site).agg(F.count(F.lit(1)).alias("parts")),
        at_risk.groupBy(*site).agg(F.count(F.lit(1)).alias("products"), V.rounded_sum(F.sum("revenue"), F.sum("revenue_rest")).alias("revenue")),
    ]
    joined = counts[0].join(counts[1], site, "left").join(counts[2], site, "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        *site,
        "partner_parts",
        F.coalesce("parts", zero).alias("parts"),
        F.coalesce("products", zero).alias("products"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,6)").alias("revenue"),
    )
