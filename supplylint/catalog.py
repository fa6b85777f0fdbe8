"""The ten sheet types of a supply-chain workbook and the tab names they land under.

Every sheet table stores its cells as raw text, keyed by ``file_id`` (the landed sheet
file) and ``row_no`` (the spreadsheet row).  The lists below describe the layout of the
workbook template: which tab carries which sheet, and which columns each sheet has.
"""

from __future__ import annotations

# Sheet tables, in template order.
SHEETS: tuple[str, ...] = (
    "partners",
    "sourcing",
    "bom",
    "products",
    "execution",
    "sites",
    "product_sites",
    "part_sites",
    "contacts",
    "site_links",
)

# Tab names of the workbook template (continuation suffix removed) and the sheet each
# one carries.  "1. Suppliers" and "3. BOM" are accepted alternates.
TAB_TO_SHEET: dict[str, str] = {
    "1. Partners": "partners",
    "1. Suppliers": "partners",
    "2. Part sourcing": "sourcing",
    "3. BOM and Alt Parts": "bom",
    "3. BOM": "bom",
    "4. Product": "products",
    "5. Executional Details": "execution",
    "6. Site List": "sites",
    "7. Product - Site Map": "product_sites",
    "8. Part - Site Map": "part_sites",
    "9. Customer Contact Information": "contacts",
    "11. Site to Site Mapping": "site_links",
}

# Alternate tabs whose headers use the word "Supplier" for "Partner".
ALIAS_TABS: tuple[str, ...] = ("1. Suppliers", "3. BOM")
SUPPLIER_TAB = "1. Suppliers"

# Data columns of each sheet table (file_id and row_no come first in every table).
SHEET_COLUMNS: dict[str, tuple[str, ...]] = {
    "partners": (
        "partner_name", "partner_external_id", "partner_type", "partner_approval_status",
        "category", "partner_head_quarters_address", "partner_contact_name",
        "partner_contact_email", "partner_contact_work_phone", "partner_contact_title",
        "supply_chain_mapping_required", "bcp_required", "conflict_minerals_required",
        "corporate_social_responsibility_required", "capacity_risk_survey_required",
        "change_notification_required", "financial_risk_1_credit_risk_score",
        "financial_risk_2_health_risk_score", "financial_risk_3_debt_rating_score",
        "financial_risk_4_z_risk_score", "partner_custom_defined_risk_score_1",
        "partner_custom_defined_risk_score_2", "partner_custom_defined_risk_score_3",
        "partner_custom_defined_risk_score_4", "partner_custom_defined_risk_score_5",
        "name_of_escalation_manager_1", "name_of_escalation_manager_2",
        "name_of_escalation_manager_3", "partner_emergency_contact_name",
        "partner_emergency_contact_email", "partner_emergency_contact_work_phone",
        "partner_duns_number", "tier_level", "higher_tier_partner",
    ),
    "sourcing": (
        "part_number", "description", "type", "part_category", "partner_name",
        "partner_part_number", "qualification_status", "alternate_mpn_number_1",
        "alternate_mpn_number_2", "alternate_mpn_number_3", "alternate_mpn_number_4",
        "alternate_mpn_number_5", "sourcing", "split", "part_custom_defined_risk_score_1",
        "part_custom_defined_risk_score_2", "part_custom_defined_risk_score_3",
        "part_custom_defined_risk_score_4", "part_custom_defined_risk_score_5",
        "supply_chain_mapping_required", "conflict_minerals_required",
        "change_notification_required", "annual_spend_on_partner_part",
    ),
    "bom": ("product_name", "part_number", "alternate_part_number"),
    "products": (
        "product_hierarchy_level_1", "product_hierarchy_level_2", "product_hierarchy_level_3",
        "product_hierarchy_level_4", "product_hierarchy_level_5", "product_hierarchy_level_6",
        "product_name", "product_description", "revenue_q1", "revenue_q2", "revenue_q3",
        "revenue_q4", "fg_inventory_weeks", "bi_income_q1", "bi_income_q2", "bi_income_q3",
        "bi_income_q4", "operating_profit_q1", "operating_profit_q2", "operating_profit_q3",
        "operating_profit_q4",
    ),
    "execution": (
        "part_number", "demand_3m", "demand_6m", "inventory_on_hand", "inventory_on_order",
        "reduced_lead_time", "full_lead_time", "type_of_procurement_method",
        "company_part_custom_defined_risk_score_1", "company_part_custom_defined_risk_score_2",
        "company_part_custom_defined_risk_score_3", "company_part_custom_defined_risk_score_4",
        "company_part_custom_defined_risk_score_5",
    ),
    "sites": (
        "site_number", "street_address_1", "street_address_2", "city", "state_province",
        "postal_zip_code", "country", "site_ownership", "activity", "recovery_time",
        "alternate_site_number", "alternate_site_bring_up_time", "partner_name",
        "subcontractor_name", "site_duns_number", "site_emergency_contact_name",
        "site_emergency_contact_email", "site_emergency_contact_work_phone",
    ),
    "product_sites": (
        "product_name", "alt_site_qualified_y_n", "site_number", "activity", "recovery_time",
        "revenue_split",
    ),
    "part_sites": (
        "partner_name", "partner_part_number", "alt_site_qualified", "site_number", "activity",
        "recovery_time", "alternate_site_number", "alternate_site_bring_up_time",
    ),
    "contacts": (
        "name_of_contact", "contact_email_address", "contact_phone_number", "contact_title",
        "user_type", "receive_emails", "receive_impact_notifications",
    ),
    "site_links": ("from_site_number", "to_site_number", "partner_part_number"),
}

# Canonical header forms that the template writes differently from the column name.
# The execution sheet labels its demand columns "3M Demand" and "6M Demand".
HEADER_SYNONYMS: dict[str, str] = {
    "3m_demand": "demand_3m",
    "6m_demand": "demand_6m",
}

# Allowed values of the two enumerations of the sourcing sheet.
SOURCING_TYPES: tuple[str, ...] = ("Sole-Sourced", "Multi-Sourced", "Single-Sourced")
QUALIFICATION_STATUSES: tuple[str, ...] = ("Qualified", "In Progress", "Going EoL")

# Picklist names shared by all submissions.
PARTNER_TYPE_LIST = "partner_type"
SITE_ACTIVITY_LIST = "site_activity"

# Spreadsheet limit: data rows per tab (one row is the header).
MAX_TAB_ROWS = 1_048_575
