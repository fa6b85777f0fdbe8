"""Reference SQL (DuckDB dialect) that states independently what some queries return.

Each file computes one query's result over the landed tables registered as views
under their own names.  The tests run each file and compare it with the Spark query.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))

# Query name -> the SQL file that computes its result.
SQL_FILES: dict[str, str] = {
    "duplicate_sites_keep_first": "repeated_site_rows.sql",
    "duplicate_products_keep_first": "repeated_product_rows.sql",
    "site_disruption_impact": "site_disruption.sql",
    "sole_source_revenue_exposure": "sole_source_exposure.sql",
    "partner_spend_summary": "partner_spend.sql",
    "parts_per_partner": "parts_per_partner.sql",
    "conflicting_sourcing_values": "sourcing_conflicts.sql",
    "conflicting_partner_types": "partner_type_conflicts.sql",
    "conflicting_product_revenue": "product_revenue_conflicts.sql",
    "site_number_conflicts": "site_number_conflicts.sql",
    "sourcing_split_totals": "sourcing_split_totals.sql",
    "merge_partner_duplicates": "merged_partners.sql",
    "harmonize_product_revenue": "harmonized_revenue.sql",
    "unknown_partner_types": "unknown_partner_types.sql",
    "sourcing_from_non_tier1": "non_tier1_sourcing.sql",
    "alternate_site_unlisted": "alternate_sites_unlisted.sql",
    "tier_parent_mismatch": "tier_parent_mismatch.sql",
    "site_recovery_checks": "site_recovery_checks.sql",
    "site_contact_checks": "site_contact_checks.sql",
    "non_numeric_scores": "non_numeric_scores.sql",
    "parts_without_description": "parts_without_description.sql",
    "fill_revenue_defaults": "revenue_defaults.sql",
    "scv_flag_defaults": "mapping_flag_defaults.sql",
    "partner_tier_chains": "tier_chain_depths.sql",
    "site_link_reach": "site_reach.sql",
}


def sql_text(name: str) -> str:
    with open(os.path.join(HERE, name), encoding="utf-8") as f:
        return f.read()


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {q: sql_text(f) for q, f in SQL_FILES.items()}
