"""Each query with reference SQL returns exactly what the SQL computes, run by DuckDB
over the same tables, on the small folder and on the folder of odd rows."""

import bisect
import datetime
import math
import decimal
import os

import duckdb
import pytest

from supplylint.plans import (
    networks,
    partners,
    products,
    sites,
    sourcing,
)
from supplylint.plans.sql import SQL_FILES, sql_text

TABLES = (
    "landed_files", "picklists", "partners", "sourcing", "bom", "products", "execution",
    "sites", "product_sites", "part_sites", "contacts", "site_links",
)

QUERIES = {
    "duplicate_sites_keep_first": sites.duplicate_sites_keep_first,
    "duplicate_products_keep_first": products.duplicate_products_keep_first,
    "sole_source_revenue_exposure": networks.sole_source_revenue_exposure,
    "partner_spend_summary": sourcing.partner_spend_summary,
    "parts_per_partner": sourcing.parts_per_partner,
    "conflicting_sourcing_values": sourcing.conflicting_sourcing_values,
    "conflicting_partner_types": partners.conflicting_partner_types,
    "conflicting_product_revenue": products.conflicting_product_revenue,
    "site_number_conflicts": sites.site_number_conflicts,
    "sourcing_split_totals": sourcing.sourcing_split_totals,
    "merge_partner_duplicates": partners.merge_partner_duplicates,
    "harmonize_product_revenue": products.harmonize_product_revenue,
    "unknown_partner_types": partners.unknown_partner_types,
    "sourcing_from_non_tier1": sourcing.sourcing_from_non_tier1,
    "alternate_site_unlisted": sites.alternate_site_unlisted,
    "tier_parent_mismatch": partners.tier_parent_mismatch,
    "site_recovery_checks": sites.site_recovery_checks,
    "site_contact_checks": sites.site_contact_checks,
    "site_disruption_impact": networks.site_disruption_impact,
    "partner_tier_chains": networks.partner_tier_chains,
    "site_link_reach": networks.site_link_reach,
    "non_numeric_scores": partners.non_numeric_scores,
    "parts_without_description": sourcing.parts_without_description,
    "fill_revenue_defaults": products.fill_revenue_defaults,
    "scv_flag_defaults": sourcing.scv_flag_defaults,
}


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def rows_key(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_query_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    got = QUERIES[name](spark, folder).collect()
    expected = duck_rows(folder, sql_text(SQL_FILES[name]))
    assert rows_key(got) == rows_key(expected)


ROW_RULE_QUERIES = {
    "partner_contact_checks": partners.partner_contact_checks,
    "partner_tier_rules": partners.partner_tier_rules,
    "invalid_duns_numbers": partners.invalid_duns_numbers,
    "invalid_partner_emails": partners.invalid_partner_emails,
    "partner_scores_invalid": partners.partner_scores_invalid,
    "sourcing_without_part_ids": sourcing.sourcing_without_part_ids,
    "sourcing_bad_enumerations": sourcing.sourcing_bad_enumerations,
    "sourcing_split_out_of_range": sourcing.sourcing_split_out_of_range,
    "fg_inventory_invalid": products.fg_inventory_invalid,
    "revenue_out_of_range": products.revenue_out_of_range,
    "sites_missing_address": sites.sites_missing_address,
    "invalid_site_numbers": sites.invalid_site_numbers,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def row_rule_reference(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    rows = duck_rows(folder, sql_text("row_rules.sql"))
    return folder, rows


@pytest.mark.parametrize("name", sorted(ROW_RULE_QUERIES))
def test_row_rules_match_reference_sql(spark, row_rule_reference, name):
    folder, rows = row_rule_reference
    expected = [r[1:] for r in rows if r[0] == name]
    got = ROW_RULE_QUERIES[name](spark, folder).collect()
    assert rows_key(got) == rows_key(expected)
