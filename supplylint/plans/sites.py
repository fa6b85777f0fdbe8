"""Site list checks: addresses, site numbers and identity, activities, recovery and
alternate sites, emergency contacts and repeats.

A site row is one activity at a partner's site.  A site's identity is its partner and
six address fields; a site number should name exactly one identity and vice versa.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SHEET_COLUMNS, SITE_ACTIVITY_LIST
from ..functions import values as V
from ..operators.context import Workbooks
from ..operators.groups import join_group_stats, mark_repeats
from ..operators.lookups import mark_found, mark_in_picklist
from ..operators.rules import ERROR, WARNING, Rule, Suite
from .common import rule_findings

IDENTITY = (
    "partner_name",
    "street_address_1",
    "street_address_2",
    "city",
    "state_province",
    "postal_zip_code",
    "country",
)
ADDRESS_RULES = (
    ("site_number", "site_number_blank"),
    ("partner_name", "partner_name_blank"),
    ("street_address_1", "street_address1_blank"),
    ("city", "city_blank"),
    ("state_province", "state_province_blank"),
    ("country", "country_blank"),
)
IDENTITY_RULES = (
    "same_site_number_for_diff_sites",
    "diff_site_number_for_same_site",
    "site_numbers_with_same_duns",
)
RECOVERY_RULES = (
    "site_activity_blank",
    "recovery_time_blank",
    "recovery_time_invalid",
    "altsite_blank",
    "altsite_bringuptime_blank",
    "altsite_bringuptime_invalid",
    "bringuptime_greater_recoverytime",
    "altsite_primarysite_same",
)
CONTACT_RULES = (
    "emergency_contact_name_blank",
    "emergency_contact_email_blank",
    "emergency_contact_name_email_required",
    "emergency_contact_email_invalid",
    "invalid_duns",
)
# Columns that do not take part in the repeat check of a site row.
REPEAT_IGNORED = ("site_ownership", "site_emergency_contact_name", "site_emergency_contact_work_phone")


def _identity_conflicts(df: DataFrame, base: DataFrame) -> DataFrame:
    """Flag one number with several identities, one identity with several numbers and
    one DUNS number with several site numbers."""
    ident = F.struct(*[F.col(c) for c in IDENTITY])
    # Identities are compared as a whole (NULL fields equal) through struct ordering:
    # the least and greatest identity of a number differ exactly when two differ.

    def differ(lo: str, hi: str) -> Column:
        return F.coalesce(F.col(lo) != F.col(hi), F.lit(False))

    df = join_group_stats(
        df,
        ["site_number"],
        {"__n_lo": F.min(ident), "__n_hi": F.max(ident)},
        where=F.col("site_number").isNotNull(),
        null_safe=False,
        tag="num",
        source=base,
        finish={"number_conflict": F.col("site_number").isNotNull() & differ("__n_lo", "__n_hi")},
    )
    df = join_group_stats(
        df,
        list(IDENTITY),
        {"__i_lo": F.min("site_number"), "__i_hi": F.max("site_number")},
        where=F.col("site_number").isNotNull(),
        null_safe=True,
        tag="ident",
        source=base,
        finish={"identity_conflict": differ("__i_lo", "__i_hi")},
    )
    return join_group_stats(
        df,
        ["site_duns_number"],
        {"__d_lo": F.min("site_number"), "__d_hi": F.max("site_number")},
        where=F.col("site_duns_number").isNotNull() & F.col("site_number").isNotNull(),
        null_safe=False,
        tag="duns",
        source=base,
        finish={"duns_conflict": F.col("site_duns_number").isNotNull() & differ("__d_lo", "__d_hi")},
    )


def sites_suite(wb: Workbooks) -> Suite:
    c = F.col
    act, rec = c("activity"), c("recovery_time")
    alt, bring = c("alternate_site_number"), c("alternate_site_bring_up_time")
    name = c("site_emergency_contact_name")
    email = c("site_emergency_contact_email")
    phone = c("site_emergency_contact_work_phone")
    rec_v, bring_v = (F.when(V.is_whole(x), V.number_order(x)) for x in ("recovery_time", "alternate_site_bring_up_time"))
    rules = [
        *[Rule(k, ERROR, c(col).isNull()) for col, k in ADDRESS_RULES],
        Rule(
            "site_number_invalid",
            ERROR,
            c("site_number").isNotNull() & ~V.is_alnum("site_number"),
        ),
        Rule("same_site_number_for_diff_sites", ERROR, c("number_conflict"), ("identity",)),
        Rule("diff_site_number_for_same_site", ERROR, c("identity_conflict"), ("identity",)),
        Rule("site_numbers_with_same_duns", WARNING, c("duns_conflict"), ("identity",)),
        Rule("site_activity_blank", ERROR, rec.isNotNull() & act.isNull()),
        Rule(
            "site_activity_invalid",
            ERROR,
            act.isNotNull() & ~c("activity_listed"),
            ("activity_listed",),
        ),
        Rule("recovery_time_blank", ERROR, act.isNotNull() & rec.isNull()),
        Rule(
            "recovery_time_invalid",
            ERROR,
            rec.isNotNull() & ~V.whole_in("recovery_time", 1, 52),
        ),
        Rule("altsite_blank", ERROR, bring.isNotNull() & alt.isNull()),
        Rule("altsite_bringuptime_blank", ERROR, alt.isNotNull() & bring.isNull()),
        Rule(
            "altsite_bringuptime_invalid",
            ERROR,
            bring.isNotNull() & ~V.whole_in("alternate_site_bring_up_time", 1, 51),
        ),
        Rule(
            "bringuptime_greater_recoverytime",
            ERROR,
            F.coalesce(bring_v >= rec_v, F.lit(False)),
        ),
        Rule("altsite_primarysite_same", ERROR, alt == c("site_number")),
        Rule(
            "alt_site_absent",
            ERROR,
            alt.isNotNull() & ~c("alt_listed"),
            ("alt_listed",),
        ),
        Rule(
            "partner_different",
            ERROR,
            alt.isNotNull() & c("alt_listed") & ~c("alt_same_partner"),
            ("alt_listed", "alt_same_partner"),
        ),
        Rule("emergency_contact_name_blank", ERROR, email.isNotNull() & name.isNull()),
        Rule("emergency_contact_email_blank", ERROR, name.isNotNull() & email.isNull()),
        Rule(
            "emergency_contact_name_email_required",
            ERROR,
            phone.isNotNull() & name.isNull() & email.isNull(),
        ),
        Rule(
            "emergency_contact_email_invalid",
            ERROR,
            email.isNotNull() & ~V.is_partner_email(email),
        ),
        Rule(
            "invalid_duns",
            ERROR,
            c("site_duns_number").isNotNull() & ~V.is_duns("site_duns_number"),
        ),
        Rule("site_list_duplicate_warning", WARNING, c("site_repeat"), ("site_repeat",)),
    ]
    repeat_keys = [x for x in SHEET_COLUMNS["sites"] if x not in REPEAT_IGNORED]
    helpers = {
        "identity": _identity_conflicts,
        "activity_listed": lambda df, base: mark_in_picklist(
            df, wb.picklist(SITE_ACTIVITY_LIST), "activity", "activity_listed"
        ),
        "alt_listed": lambda df, base: mark_found(
            df, wb.rows("sites"), ["alternate_site_number"], ["site_number"], "alt_listed"
        ),
        "alt_same_partner": lambda df, base: mark_found(
            df,
            wb.rows("sites"),
            ["alternate_site_number", "partner_name"],
            ["site_number", "partner_name"],
            "alt_same_partner",
        ),
        "site_repeat": lambda df, base: mark_repeats(df, repeat_keys, "site_repeat", source=base),
    }
    return Suite("sites", rules, helpers)


def validate_sites(spark: SparkSession, base: str) -> DataFrame:
    """All site rules: one row per site row and rule that fires."""
    return rule_findings(spark, base, "sites", sites_suite, severity=True)


def sites_missing_address(spark: SparkSession, base: str) -> DataFrame:
    """Blank site number, partner or required address fields."""
    return rule_findings(spark, base, "sites", sites_suite, [k for _, k in ADDRESS_RULES])


def invalid_site_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Filled site numbers that are not purely ASCII letters and digits."""
    return rule_findings(spark, base, "sites", sites_suite, ["site_number_invalid"])


def site_number_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Site numbers and identities that do not map one to one, and shared DUNS."""
    return rule_findings(spark, base, "sites", sites_suite, IDENTITY_RULES)


def site_recovery_checks(spark: SparkSession, base: str) -> DataFrame:
    """Missing, malformed or inconsistent activity, recovery and alternate-site data."""
    return rule_findings(spark, base, "sites", sites_suite, RECOVERY_RULES)


def site_contact_checks(spark: SparkSession, base: str) -> DataFrame:
    """Incomplete or malformed emergency contacts and malformed site DUNS numbers."""
    return rule_findings(spark, base, "sites", sites_suite, CONTACT_RULES)


def alternate_site_unlisted(spark: SparkSession, base: str) -> DataFrame:
    """Alternate sites that are not listed, or belong to another partner."""
    return rule_findings(
        spark, base, "sites", sites_suite, ["alt_site_absent", "partner_different"]
    )


def duplicate_sites_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """Repeated site rows after the first, ignoring ownership and contact name and
    phone."""
    return rule_findings(spark, base, "sites", sites_suite, ["site_list_duplicate_warning"])
