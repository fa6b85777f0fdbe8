"""Part sourcing checks, defaults and spend summaries.

A sourcing row says that a customer part is bought from a partner, with that
partner's part number, its share of the part (split), qualification, risk scores and
annual spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import QUALIFICATION_STATUSES, SOURCING_TYPES
from ..functions import values as V
from ..operators.context import Workbooks
from ..operators.groups import mark_conflict, mark_conflicts, mark_repeats, mark_wrong_total
from ..operators.rules import ERROR, WARNING, Rule, Suite
from .common import rule_findings, mark_tier_one

SCORES = tuple(f"part_custom_defined_risk_score_{i}" for i in range(1, 6))
SCORE_RULES = tuple(f"custom_defined_risk{i}_invalid" for i in range(1, 6))
ID_RULES = ("either_cpn_ppn", "customer_part_blank", "partner_part_blank", "partner_name_blank")
CONFLICT_RULES = ("part_category_unique", "multiple_description", "multiple_spends")


def sourcing_suite(wb: Workbooks) -> Suite:
    c = F.col
    rules = [
        Rule("customer_part_blank", ERROR, c("part_number").isNull()),
        Rule("partner_part_blank", ERROR, c("partner_part_number").isNull()),
        Rule("either_cpn_ppn", ERROR, c("part_number").isNull() & c("partner_part_number").isNull()),
        Rule("partner_name_blank", ERROR, c("partner_name").isNull()),
        Rule(
            "partner_name_invalid",
            ERROR,
            c("partner_name").isNotNull() & ~c("tier_one"),
            ("tier_one",),
        ),
        Rule(
            "sourcing_field_invalid",
            ERROR,
            c("sourcing").isNull() | ~c("sourcing").isin(*SOURCING_TYPES),
        ),
        Rule(
            "qualification_status_invalid",
            ERROR,
            c("qualification_status").isNull()
            | ~c("qualification_status").isin(*QUALIFICATION_STATUSES),
        ),
        Rule("annual_spend_invalid", ERROR, ~V.is_amount("annual_spend_on_partner_part")),
        Rule(
            "split_invalid",
            ERROR,
            c("part_number").isNotNull() & ~V.number_in("split", 0, 100),
        ),
        Rule("split_sum_invalid", ERROR, c("split_sum_bad"), ("split_sum",)),
        *[Rule(k, ERROR, ~V.score_in(s, 1, 10)) for k, s in zip(SCORE_RULES, SCORES)],
        Rule("part_category_unique", ERROR, c("category_conflict"), ("part_conflicts",)),
        Rule(
            "custpart_partnername_partnerpart_invalid",
            WARNING,
            c("line_repeat"),
            ("line_repeat",),
        ),
        Rule("multiple_spends", WARNING, c("spend_conflict"), ("spend_conflict",)),
        Rule(
            "multiple_description",
            WARNING,
            c("description_conflict"),
            ("part_conflicts",),
        ),
        Rule(
            "scv_false",
            WARNING,
            c("partner_name").isNotNull()
            & c("partner_part_number").isNotNull()
            & c("part_number").isNull(),
        ),
    ]
    helpers = {
        "tier_one": lambda df, base: mark_tier_one(df, wb, "partner_name", "tier_one"),
        "split_sum": lambda df, base: mark_wrong_total(df, ["part_number"], "split", 100, "split_sum_bad", base),
        "part_conflicts": lambda df, base: mark_conflicts(
            df,
            ["part_number"],
            {"category_conflict": F.col("part_category"), "description_conflict": F.lower(F.col("description"))},
            "part_conflicts",
            source=base,
        ),
        "spend_conflict": lambda df, base: mark_conflict(
            df, ["partner_part_number"], F.col("annual_spend_on_partner_part"), "spend_conflict", source=base
        ),
        "line_repeat": lambda df, base: mark_repeats(
            df, ["part_number", "partner_name", "partner_part_number"], "line_repeat", source=base
        ),
    }
    return Suite("sourcing", rules, helpers)


def validate_sourcing(spark: SparkSession, base: str) -> DataFrame:
    """All part sourcing rules: one row per sourcing row and rule that fires."""
    return rule_findings(spark, base, "sourcing", sourcing_suite, severity=True)


def sourcing_split_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows of parts whose numeric splits do not total exactly 100."""
    return rule_findings(spark, base, "sourcing", sourcing_suite, ["split_sum_invalid"])


def sourcing_split_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Rows naming a part whose split is missing, not a number or outside 0..100."""
    return rule_findings(spark, base, "sourcing", sourcing_suite, ["split_invalid"])


def conflicting_sourcing_values(spark: SparkSession, base: str) -> DataFrame:
    """Parts with several categories or descriptions; partner parts with several
    spends."""
    return rule_findings(
        spark, base, "sourcing", sourcing_suite, CONFLICT_RULES, severity=True
    )


def sourcing_from_non_tier1(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose partner is not a tier-1 partner of the submission."""
    return rule_findings(spark, base, "sourcing", sourcing_suite, ["partner_name_invalid"])


def sourcing_without_part_ids(spark: SparkSession, base: str) -> DataFrame:
    """Rows lacking part numbers or the partner."""
    return rule_findings(spark, base, "sourcing", sourcing_suite, ID_RULES)


def sourcing_bad_enumerations(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose sourcing type or qualification status is not an allowed value."""
    return rule_findings(
        spark, base, "sourcing", sourcing_suite,
        ["sourcing_field_invalid", "qualification_status_invalid"],
    )


def parts_without_description(spark: SparkSession, base: str) -> DataFrame:
    """Sourcing rows that name a part but give no description."""
    return (
        Workbooks(spark, base)
        .table("sourcing")
        .where(F.col("part_number").isNotNull() & F.col("description").isNull())
        .select("file_id", "row_no", "part_number")
    )


def scv_flag_defaults(spark: SparkSession, base: str) -> DataFrame:
    """The supply-chain-mapping flag set to ``false`` where a partner part is given
    with its partner but without a customer part."""
    c = F.col
    hit = c("partner_name").isNotNull() & c("partner_part_number").isNotNull() & c("part_number").isNull()
    return (
        Workbooks(spark, base)
        .table("sourcing")
        .select(
            "file_id",
            "row_no",
            F.when(hit, F.lit("false")).otherwise(c("supply_chain_mapping_required")).alias(
                "supply_chain_mapping_required"
            ),
            hit.alias("defaulted"),
        )
    )


def partner_spend_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per submission and partner: rows, total valid spend and unreadable spends."""
    spend = F.col("annual_spend_on_partner_part")
    valid = V.is_amount(spend)
    head, tail = (F.sum(F.when(valid, part)) for part in V.sum_parts(V.strip_money(spend)))
    return (
        Workbooks(spark, base)
        .rows("sourcing")
        .where(F.col("partner_name").isNotNull())
        .groupBy("submission_id", "partner_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            V.rounded_sum(head, tail).alias("spend"),
            F.count(F.when(spend.isNotNull() & ~valid, F.lit(1))).alias("invalid_spends"),
        )
    )


def parts_per_partner(spark: SparkSession, base: str) -> DataFrame:
    """Per submission and partner: sourcing rows and those giving a partner part."""
    return (
        Workbooks(spark, base)
        .rows("sourcing")
        .groupBy("submission_id", "partner_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("partner_part_number").alias("partner_parts"),
        )
    )
