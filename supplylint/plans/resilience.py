"""What stops when a partner fails, and which parts run out before their sites recover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..operators.context import Workbooks, order_key
from ..operators.graphs import transitive_reach
from ..session import ensure_checkpoint_dir

SUB = "submission_id"


def partner_failure_cascade(spark: SparkSession, base: str) -> DataFrame:
    """For every partner, how many partners, parts and products stop if it fails.

    A stopped partner stops those it supplies.  A part is lost once all partners that sell
    it have stopped; a product stops with a lost part, unless an alternate of that part can
    still be bought.  "All of them stopped" is a comparison of two counts, so no list of
    partners or alternates is ever gathered."""
    ensure_checkpoint_dir(spark)
    wb = Workbooks(spark, base)
    rows = wb.rows("partners").where(F.col("partner_name").isNotNull())
    partners = rows.select(SUB, F.col("partner_name").alias("failed")).distinct()
    supplies = rows.where(F.col("higher_tier_partner").isNotNull()).select(SUB, F.col("partner_name").alias("src"), F.col("higher_tier_partner").alias("dst"))
    reached = transitive_reach(supplies).where("src <> dst").select(SUB, F.col("src").alias("failed"), F.col("dst").alias("partner_name"))
    down = reached.unionByName(partners.withColumn("partner_name", F.col("failed")))

    sold = wb.rows("sourcing").select(SUB, "part_number", "partner_name").dropna().distinct()
    sellers = sold.groupBy(SUB, "part_number").agg(F.count(F.lit(1)).alias("sellers"))
    lost = (
        down.join(sold, [SUB, "partner_name"]).groupBy(SUB, "failed", "part_number").agg(F.count(F.lit(1)).alias("stopped"))
        .join(sellers, [SUB, "part_number"]).where("stopped = sellers").select(SUB, "failed", "part_number").checkpoint()
    )

    bom = wb.rows("bom").where(F.col("product_name").isNotNull() & F.col("part_number").isNotNull())
    use = [SUB, "product_name", "part_number"]
    for_sale = sellers.select(SUB, F.col("part_number").alias("alternate_part_number"))
    alternates = bom.select(*use, "alternate_part_number").distinct().join(for_sale, [SUB, "alternate_part_number"])
    needed = lost.join(bom.select(*use).distinct(), [SUB, "part_number"])
    lost_too = lost.withColumnRenamed("part_number", "alternate_part_number")
    gone = needed.join(alternates, use).join(lost_too, [SUB, "failed", "alternate_part_number"]).groupBy(*use, "failed").agg(F.count(F.lit(1)).alias("gone"))
    had = alternates.groupBy(*use).agg(F.count(F.lit(1)).alias("had"))
    stopped = needed.join(had, use, "left").join(gone, [*use, "failed"], "left").na.fill(0, ["had", "gone"]).where("had = gone")

    def count(df: DataFrame, name: str, of: str) -> DataFrame:
        return df.groupBy(SUB, "failed").agg(F.count_distinct(of).alias(name))

    out = partners
    for df in (count(reached, "stopped_partners", "partner_name"), count(lost, "lost_parts", "part_number"), count(stopped, "stopped_products", "product_name")):
        out = out.join(df, [SUB, "failed"], "left")
    return out.na.fill(0).withColumnRenamed("failed", "partner_name")


def _quantity(cell: str) -> Column:
    """A quantity from 0 to a billion, rounded to a whole number; NULL for other cells."""
    value = V.to_decimal(V.strip_money(F.col(cell)), 0)
    return F.when((value >= 0) & (value <= 10**9), value.cast("decimal(10,0)"))


def outage_weeks() -> Column:
    """Weeks until a part is made again: the site recovers, or its alternate takes over."""
    recovery, takeover = (V.to_number(c) for c in ("recovery_time", "alternate_site_bring_up_time"))
    takes_over = F.col("alternate_site_number").isNotNull() & (takeover == F.floor(takeover)) & (takeover >= 1) & (takeover <= 51)
    return F.least(F.when((recovery >= 1) & (recovery <= 52), recovery), F.when(takes_over, takeover)).cast("decimal(20,18)")


def stock_versus_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Per part of the execution sheet: the weeks that its stock lasts, the longest outage of
    the sites that make it, and whether the stock runs out first."""
    wb = Workbooks(spark, base)
    part, made = [SUB, "part_number"], ["partner_name", "partner_part_number"]
    first = F.min_by(F.struct("inventory_on_hand", "demand_3m"), order_key())
    stock = wb.rows("execution").where(F.col("part_number").isNotNull()).groupBy(*part).agg(first.alias("first"))
    outages = wb.rows("part_sites").dropna(subset=made).groupBy(SUB, *made).agg(F.max(outage_weeks()).alias("weeks"))
    bought = wb.rows("sourcing").select(*part, *made).dropna().distinct()
    down = bought.join(outages, [SUB, *made]).groupBy(*part).agg(F.max("weeks").alias("weeks"))
    on_hand, demand, weeks = _quantity("first.inventory_on_hand"), _quantity("first.demand_3m"), F.col("weeks")
    return stock.join(down, part, "left").select(
        *part,
        F.when(demand > 0, (on_hand * 13).cast("double") / demand.cast("double")).alias("weeks_covered"),
        weeks.cast("double").alias("weeks_down"),
        (on_hand * 13 < demand * weeks).alias("at_risk"),
    )
