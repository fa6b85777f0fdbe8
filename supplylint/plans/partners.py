"""Partner (supplier) checks and consolidation.

Partners carry identity, two contacts, nine risk scores, a company (DUNS) number and
a tier with a named higher-tier parent.  The suite checks all of them; the focused
queries below expose slices of it, and the consolidation queries merge repeated
partners and follow tier chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import PARTNER_TYPE_LIST
from ..functions import values as V
from ..operators.context import Workbooks, order_key
from ..operators.groups import mark_conflict, mark_repeats
from ..operators.lookups import mark_in_picklist
from ..operators.rules import ERROR, WARNING, Rule, Suite, findings
from .common import KEEP, rule_findings

FINANCIAL_SCORES = (
    "financial_risk_1_credit_risk_score",
    "financial_risk_2_health_risk_score",
    "financial_risk_3_debt_rating_score",
    "financial_risk_4_z_risk_score",
)
CUSTOM_SCORES = tuple(f"partner_custom_defined_risk_score_{i}" for i in range(1, 6))
SCORES = FINANCIAL_SCORES + CUSTOM_SCORES
SCORE_RULES = tuple(f"financial_risk{i}_invalid" for i in range(1, 5)) + tuple(
    f"custom_defined_risk{i}_invalid" for i in range(1, 6)
)

CONTACT_RULES = (
    "partner_contact_name_blank",
    "partner_contact_email_blank",
    "partner_contact_name_email_blank",
    "emergency_contact_name_blank",
    "emergency_contact_email_blank",
    "emergency_contact_name_email_blank",
)
TIER_RULES = ("tier_level_invalid", "higher_tier_blank", "higher_tier_empty", "skip_categories")


def _contact_rules(prefix: str, names: tuple[str, str, str]) -> list[Rule]:
    name, email, phone = (F.col(f"{prefix}_{x}") for x in ("name", "email", "work_phone"))
    return [
        Rule(names[0], ERROR, email.isNotNull() & name.isNull()),
        Rule(names[1], ERROR, name.isNotNull() & email.isNull()),
        Rule(names[2], ERROR, phone.isNotNull() & name.isNull() & email.isNull()),
    ]


def _parent_tiers(wb: Workbooks):
    def helper(df: DataFrame, base: DataFrame) -> DataFrame:
        tiers = (
            wb.rows("partners")
            .where(F.col("partner_name").isNotNull())
            .select(
                F.col("submission_id").alias("__pt_s"),
                F.col("partner_name").alias("__pt_n"),
                V.tier("tier_level").alias("__pt_t"),
            )
            .groupBy("__pt_s", "__pt_n")
            .agg(F.array_sort(F.collect_set("__pt_t")).alias("parent_tiers"))
        )
        cond = (F.col("submission_id") == F.col("__pt_s")) & (
            F.col("higher_tier_partner") == F.col("__pt_n")
        )
        out = df.join(tiers.hint("merge"), cond, "left").drop("__pt_s", "__pt_n")
        return out.withColumn(
            "parent_tiers", F.coalesce(F.col("parent_tiers"), F.array().cast("array<decimal(38,0)>"))
        )

    return helper


def partners_suite(wb: Workbooks) -> Suite:
    c = F.col
    t = V.tier("tier_level")
    tier_ok = t >= F.lit(1)
    rules = [
        Rule("partner_name_blank", ERROR, c("partner_name").isNull()),
        Rule(
            "partner_type_picklist",
            ERROR,
            c("partner_type").isNull() | ~c("type_listed"),
            ("type_listed",),
        ),
        Rule("partner_type_unique", ERROR, c("type_conflict"), ("type_conflict",)),
        *_contact_rules("partner_contact", CONTACT_RULES[:3]),
        *_contact_rules("partner_emergency_contact", CONTACT_RULES[3:]),
        Rule(
            "contact_email_invalid",
            ERROR,
            c("partner_contact_email").isNotNull() & ~V.is_partner_email("partner_contact_email"),
        ),
        Rule(
            "emergency_contact_email_invalid",
            ERROR,
            c("partner_emergency_contact_email").isNotNull()
            & ~V.is_partner_email("partner_emergency_contact_email"),
        ),
        *[Rule(k, ERROR, ~V.score_in(s, 1, 10)) for k, s in zip(SCORE_RULES, SCORES)],
        Rule("tier_level_invalid", ERROR, F.coalesce(~tier_ok, F.lit(True))),
        Rule("higher_tier_blank", ERROR, (t >= F.lit(2)) & c("higher_tier_partner").isNull()),
        Rule("higher_tier_empty", ERROR, (t == F.lit(1)) & c("higher_tier_partner").isNotNull()),
        Rule(
            "higher_tier_partner_invalid_tier",
            ERROR,
            (t >= F.lit(2))
            & c("higher_tier_partner").isNotNull()
            & ~F.array_contains(c("parent_tiers"), (t - F.lit(1)).cast("decimal(38,0)")),
            ("parent_tiers",),
        ),
        Rule(
            "invalid_duns",
            ERROR,
            c("partner_duns_number").isNull() | ~V.is_duns("partner_duns_number"),
        ),
        Rule("skip_categories", WARNING, (t >= F.lit(2)) & c("category").isNotNull()),
        Rule("partners_duplicate", WARNING, c("contact_repeat"), ("contact_repeat",)),
    ]
    helpers = {
        "type_listed": lambda df, base: mark_in_picklist(
            df, wb.picklist(PARTNER_TYPE_LIST), "partner_type", "type_listed"
        ),
        "type_conflict": lambda df, base: mark_conflict(
            df, ["partner_name"], F.col("partner_type"), "type_conflict", source=base
        ),
        "parent_tiers": _parent_tiers(wb),
        "contact_repeat": lambda df, base: mark_repeats(
            df, ["partner_contact_email", "partner_emergency_contact_email"], "contact_repeat", source=base
        ),
    }
    return Suite("partners", rules, helpers)


def validate_partners(spark: SparkSession, base: str) -> DataFrame:
    """All partner rules: one row per partner row and rule that fires."""
    return rule_findings(spark, base, "partners", partners_suite, severity=True)


def unknown_partner_types(spark: SparkSession, base: str) -> DataFrame:
    """Partner rows whose type is missing or outside the partner-type picklist."""
    return rule_findings(spark, base, "partners", partners_suite, ["partner_type_picklist"])


def conflicting_partner_types(spark: SparkSession, base: str) -> DataFrame:
    """Partner rows whose name carries two or more different types in a submission."""
    return rule_findings(spark, base, "partners", partners_suite, ["partner_type_unique"])


def partner_contact_checks(spark: SparkSession, base: str) -> DataFrame:
    """Incomplete main or emergency contacts."""
    return rule_findings(spark, base, "partners", partners_suite, CONTACT_RULES)


def invalid_partner_emails(spark: SparkSession, base: str) -> DataFrame:
    """Filled contact emails that fail the partner email grammar."""
    return rule_findings(
        spark, base, "partners", partners_suite,
        ["contact_email_invalid", "emergency_contact_email_invalid"],
    )


def partner_scores_invalid(spark: SparkSession, base: str) -> DataFrame:
    """Risk scores that are missing, not numbers, or outside 1 to 10 at two places."""
    return rule_findings(spark, base, "partners", partners_suite, SCORE_RULES)


def partner_tier_rules(spark: SparkSession, base: str) -> DataFrame:
    """Malformed tiers, and parents or categories that contradict the tier."""
    return rule_findings(spark, base, "partners", partners_suite, TIER_RULES)


def invalid_duns_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Missing or malformed company (DUNS) numbers."""
    return rule_findings(spark, base, "partners", partners_suite, ["invalid_duns"])


def tier_parent_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose higher-tier partner is not listed one tier up, with the tiers at
    which that parent is listed."""
    return rule_findings(
        spark, base, "partners", partners_suite, ["higher_tier_partner_invalid_tier"],
        keep=KEEP + ("parent_tiers",),
    ).select(*KEEP, "rule", F.transform("parent_tiers", lambda t: t.try_cast("int")).alias("parent_tiers"))


def non_numeric_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every filled risk-score cell that is not a number, with its column and value."""
    wb = Workbooks(spark, base)
    cells = F.array(
        *[
            F.when(F.col(s).isNotNull() & ~V.is_number(s), F.struct(F.lit(s).alias("column"), F.col(s).alias("value")))
            for s in SCORES
        ]
    )
    return (
        wb.rows("partners")
        .select(*KEEP, F.explode(F.array_compact(cells)).alias("__c"))
        .select(*KEEP, "__c.column", "__c.value")
    )


MERGE_KEY = (
    "partner_name",
    "partner_contact_email",
    "partner_emergency_contact_email",
    "tier_level",
    "higher_tier_partner",
)


def merge_partner_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Collapse repeated partners (same name, both emails, tier and parent) into one
    row: the first row's identity and the highest of each risk score."""
    wb = Workbooks(spark, base)
    first = F.min(order_key())
    aggs = [F.count(F.lit(1)).alias("rows"), first.alias("__first")]
    aggs += [F.max(V.to_decimal(s, 2)).alias(s) for s in SCORES]
    merged = wb.rows("partners").groupBy("submission_id", *MERGE_KEY).agg(*aggs)
    return merged.select(
        "submission_id",
        *MERGE_KEY,
        "rows",
        F.col("__first.file_id").alias("first_file_id"),
        F.col("__first.row_no").alias("first_row_no"),
        *SCORES,
    )
