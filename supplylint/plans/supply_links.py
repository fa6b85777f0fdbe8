"""The supply network of every sender as one table of typed links.

A link joins two named things of a submission, for example a product and one of its parts.
Both ends are looked up in one index of everything the submission lists; links with an end
that is not listed are kept apart, with the name of that end.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import union_sheets
from ..operators.context import Workbooks
from ..session import ensure_checkpoint_dir
from .submissions import current_submissions, default_table, replace_partitions, stored

# Where each kind of thing is listed: sheet and column.
LISTED = {
    "product": ("products", "product_name"),
    "part": ("sourcing", "part_number"),
    "partner": ("partners", "partner_name"),
    "site": ("sites", "site_number"),
}
# The kinds of links: sheet, and the column of either end.
LINKS = {
    ("product", "part"): ("bom", "product_name", "part_number"),
    ("part", "partner"): ("sourcing", "part_number", "partner_name"),
    ("partner", "parent"): ("partners", "partner_name", "higher_tier_partner"),
    ("partner", "site"): ("sites", "partner_name", "site_number"),
    ("site", "site"): ("site_links", "from_site_number", "to_site_number"),
}
_LINK = "submission_id string, kind string, source string, target string, rows long, unlisted string, sender_id string"


def network_links(wb: Workbooks, chosen: DataFrame) -> DataFrame:
    """The distinct links of the chosen submissions: submission_id, kind, source, target,
    rows (that give the link) and unlisted (``source``, ``target``, ``both`` or NULL).

    Rows are counted per link before anything is looked up, so a product with a large share
    of all rows costs one lookup per part."""
    rows = lambda sheet: wb.rows(sheet).join(chosen.select("submission_id"), "submission_id", "left_semi")
    links = union_sheets([
        rows(sheet).select(
            "submission_id", F.lit(f"{a}_{b}").alias("kind"), F.lit(a).alias("source_type"), F.lit("partner" if b == "parent" else b).alias("target_type"),
            F.col(source).alias("source"), F.col(target).alias("target"),
        )
        for (a, b), (sheet, source, target) in LINKS.items()
    ]).dropna(subset=["source", "target"])
    counted = links.groupBy(*links.columns).agg(F.count(F.lit(1)).alias("rows"))
    index = union_sheets([
        rows(sheet).select("submission_id", F.lit(kind).alias("type"), F.col(column).alias("name")) for kind, (sheet, column) in LISTED.items()
    ]).dropna(subset=["name"]).distinct()

    def with_end(df: DataFrame, end: str) -> DataFrame:
        known = index.select("submission_id", F.col("type").alias(f"{end}_type"), F.col("name").alias(end), F.lit(True).alias(f"{end}_listed"))
        return df.join(known, ["submission_id", f"{end}_type", end], "left")

    missing: dict[str, Column] = {end: F.col(f"{end}_listed").isNull() for end in ("source", "target")}
    unlisted = F.when(missing["source"] & missing["target"], "both").when(missing["source"], "source").when(missing["target"], "target")
    return with_end(with_end(counted, "source"), "target").select("submission_id", "kind", "source", "target", "rows", unlisted.alias("unlisted"))


def load_supply_network(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Load the links of every sender's current submission into the table at ``table``.

    ``table/links`` holds the links whose ends are both listed, ``table/quarantine`` the
    others; a sender's older links leave both.  A rerun over the same input leaves the same
    rows.  Returns all links: sender_id, kind, source, target, rows and loaded."""
    ensure_checkpoint_dir(spark)
    table = table or default_table(spark, base, "supply_network")
    wb = Workbooks(spark, base)
    current = current_submissions(wb).select("submission_id", "sender_id").checkpoint()
    links = network_links(wb, current).checkpoint()
    listed = F.col("unlisted").isNull()
    parts = {"links": listed, "quarantine": ~listed}
    for name, chosen in parts.items():
        # a sender without such links gets one row without a kind, which clears older ones
        replace_partitions(links.where(chosen).join(current, "submission_id", "right"), "sender_id", os.path.join(table, name))
    frames = [read_links(spark, table, name).withColumn("loaded", F.lit(name == "links")) for name in parts]
    return union_sheets(frames).select("sender_id", "kind", "source", "target", "rows", "loaded")


def read_links(spark: SparkSession, table: str, name: str = "links") -> DataFrame:
    """The stored links, or with ``quarantine`` those that were held back."""
    return stored(spark, os.path.join(table, name), _LINK).where(F.col("kind").isNotNull())
