-- Continuation parts found and kept, rows read and rows kept, per submission and sheet.
WITH tabs(tab, sheet) AS (VALUES ('1. Partners', 'partners'), ('1. Suppliers', 'partners'),
  ('2. Part sourcing', 'sourcing'), ('3. BOM and Alt Parts', 'bom'), ('3. BOM', 'bom'), ('4. Product', 'products'),
  ('5. Executional Details', 'execution'), ('6. Site List', 'sites'), ('7. Product - Site Map', 'product_sites'),
  ('8. Part - Site Map', 'part_sites'), ('9. Customer Contact Information', 'contacts'),
  ('11. Site to Site Mapping', 'site_links')),
files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([1-9][0-9]*)\)$', 1), '') AS INTEGER), 1) AS part_no,
    regexp_replace(source_sheet, '\([1-9][0-9]*\)$', '') AS tab
  FROM landed_files
),
sheet_files AS (SELECT f.*, t.sheet FROM files f JOIN tabs t USING (tab)),
parts AS (
  SELECT submission_id, sheet, count(DISTINCT part_no) AS parts_found, list(DISTINCT part_no) AS nums
  FROM sheet_files GROUP BY 1, 2
),
kept_parts AS (
  SELECT submission_id, sheet, parts_found,
    (SELECT min(k) FROM range(1, parts_found + 2) g(k) WHERE NOT list_contains(nums, k)) - 1 AS parts_kept
  FROM parts
),
r AS (
  SELECT 'partners' AS sheet, file_id, md5(CAST(to_json(struct_pack(partner_name, partner_external_id, partner_type, partner_approval_status, category, partner_head_quarters_address, partner_contact_name, partner_contact_email, partner_contact_work_phone, partner_contact_title, supply_chain_mapping_required, bcp_required, conflict_minerals_required, corporate_social_responsibility_required, capacity_risk_survey_required, change_notification_required, financial_risk_1_credit_risk_score, financial_risk_2_health_risk_score, financial_risk_3_debt_rating_score, financial_risk_4_z_risk_score, partner_custom_defined_risk_score_1, partner_custom_defined_risk_score_2, partner_custom_defined_risk_score_3, partner_custom_defined_risk_score_4, partner_custom_defined_risk_score_5, name_of_escalation_manager_1, name_of_escalation_manager_2, name_of_escalation_manager_3, partner_emergency_contact_name, partner_emergency_contact_email, partner_emergency_contact_work_phone, partner_duns_number, tier_level, higher_tier_partner)) AS VARCHAR)) AS cells,
    COALESCE(partner_name, partner_external_id, partner_type, partner_approval_status, category, partner_head_quarters_address, partner_contact_name, partner_contact_email, partner_contact_work_phone, partner_contact_title, supply_chain_mapping_required, bcp_required, conflict_minerals_required, corporate_social_responsibility_required, capacity_risk_survey_required, change_notification_required, financial_risk_1_credit_risk_score, financial_risk_2_health_risk_score, financial_risk_3_debt_rating_score, financial_risk_4_z_risk_score, partner_custom_defined_risk_score_1, partner_custom_defined_risk_score_2, partner_custom_defined_risk_score_3, partner_custom_defined_risk_score_4, partner_custom_defined_risk_score_5, name_of_escalation_manager_1, name_of_escalation_manager_2, name_of_escalation_manager_3, partner_emergency_contact_name, partner_emergency_contact_email, partner_emergency_contact_work_phone, partner_duns_number, tier_level, higher_tier_partner) IS NULL AS blank FROM partners
  UNION ALL SELECT 'sourcing', file_id, md5(CAST(to_json(struct_pack(part_number, description, type, part_category, partner_name, partner_part_number, qualification_status, alternate_mpn_number_1, alternate_mpn_number_2, alternate_mpn_number_3, alternate_mpn_number_4, alternate_mpn_number_5, sourcing, split, part_custom_defined_risk_score_1, part_custom_defined_risk_score_2, part_custom_defined_risk_score_3, part_custom_defined_risk_score_4, part_custom_defined_risk_score_5, supply_chain_mapping_required, conflict_minerals_required, change_notification_required, annual_spend_on_partner_part)) AS VARCHAR)),
    COALESCE(part_number, description, type, part_category, partner_name, partner_part_number, qualification_status, alternate_mpn_number_1, alternate_mpn_number_2, alternate_mpn_number_3, alternate_mpn_number_4, alternate_mpn_number_5, sourcing, split, part_custom_defined_risk_score_1, part_custom_defined_risk_score_2, part_custom_defined_risk_score_3, part_custom_defined_risk_score_4, part_custom_defined_risk_score_5, supply_chain_mapping_required, conflict_minerals_required, change_notification_required, annual_spend_on_partner_part) IS NULL FROM sourcing
  UNION ALL SELECT 'bom', file_id, md5(CAST(to_json(struct_pack(product_name, part_number, alternate_part_number)) AS VARCHAR)),
    COALESCE(product_name, part_number, alternate_part_number) IS NULL FROM bom
  UNION ALL SELECT 'products', file_id, md5(CAST(to_json(struct_pack(product_hierarchy_level_1, product_hierarchy_level_2, product_hierarchy_level_3, product_hierarchy_level_4, product_hierarchy_level_5, product_hierarchy_level_6, product_name, product_description, revenue_q1, revenue_q2, revenue_q3, revenue_q4, fg_inventory_weeks, bi_income_q1, bi_income_q2, bi_income_q3, bi_income_q4, operating_profit_q1, operating_profit_q2, operating_profit_q3, operating_profit_q4)) AS VARCHAR)),
    COALESCE(product_hierarchy_level_1, product_hierarchy_level_2, product_hierarchy_level_3, product_hierarchy_level_4, product_hierarchy_level_5, product_hierarchy_level_6, product_name, product_description, revenue_q1, revenue_q2, revenue_q3, revenue_q4, fg_inventory_weeks, bi_income_q1, bi_income_q2, bi_income_q3, bi_income_q4, operating_profit_q1, operating_profit_q2, operating_profit_q3, operating_profit_q4) IS NULL FROM products
  UNION ALL SELECT 'execution', file_id, md5(CAST(to_json(struct_pack(part_number, demand_3m, demand_6m, inventory_on_hand, inventory_on_order, reduced_lead_time, full_lead_time, type_of_procurement_method, company_part_custom_defined_risk_score_1, company_part_custom_defined_risk_score_2, company_part_custom_defined_risk_score_3, company_part_custom_defined_risk_score_4, company_part_custom_defined_risk_score_5)) AS VARCHAR)),
    COALESCE(part_number, demand_3m, demand_6m, inventory_on_hand, inventory_on_order, reduced_lead_time, full_lead_time, type_of_procurement_method, company_part_custom_defined_risk_score_1, company_part_custom_defined_risk_score_2, company_part_custom_defined_risk_score_3, company_part_custom_defined_risk_score_4, company_part_custom_defined_risk_score_5) IS NULL FROM execution
  UNION ALL SELECT 'sites', file_id, md5(CAST(to_json(struct_pack(site_number, street_address_1, street_address_2, city, state_province, postal_zip_code, country, site_ownership, activity, recovery_time, alternate_site_number, alternate_site_bring_up_time, partner_name, subcontractor_name, site_duns_number, site_emergency_contact_name, site_emergency_contact_email, site_emergency_contact_work_phone)) AS VARCHAR)),
    COALESCE(site_number, street_address_1, street_address_2, city, state_province, postal_zip_code, country, site_ownership, activity, recovery_time, alternate_site_number, alternate_site_bring_up_time, partner_name, subcontractor_name, site_duns_number, site_emergency_contact_name, site_emergency_contact_email, site_emergency_contact_work_phone) IS NULL FROM sites
  UNION ALL SELECT 'product_sites', file_id, md5(CAST(to_json(struct_pack(product_name, alt_site_qualified_y_n, site_number, activity, recovery_time, revenue_split)) AS VARCHAR)),
    COALESCE(product_name, alt_site_qualified_y_n, site_number, activity, recovery_time, revenue_split) IS NULL FROM product_sites
  UNION ALL SELECT 'part_sites', file_id, md5(CAST(to_json(struct_pack(partner_name, partner_part_number, alt_site_qualified, site_number, activity, recovery_time, alternate_site_number, alternate_site_bring_up_time)) AS VARCHAR)),
    COALESCE(partner_name, partner_part_number, alt_site_qualified, site_number, activity, recovery_time, alternate_site_number, alternate_site_bring_up_time) IS NULL FROM part_sites
  UNION ALL SELECT 'contacts', file_id, md5(CAST(to_json(struct_pack(name_of_contact, contact_email_address, contact_phone_number, contact_title, user_type, receive_emails, receive_impact_notifications)) AS VARCHAR)),
    COALESCE(name_of_contact, contact_email_address, contact_phone_number, contact_title, user_type, receive_emails, receive_impact_notifications) IS NULL FROM contacts
  UNION ALL SELECT 'site_links', file_id, md5(CAST(to_json(struct_pack(from_site_number, to_site_number, partner_part_number)) AS VARCHAR)),
    COALESCE(from_site_number, to_site_number, partner_part_number) IS NULL FROM site_links
),
rr AS (SELECT r.*, f.submission_id, f.part_no FROM r JOIN files f USING (file_id)),
counts AS (
  SELECT rr.submission_id, rr.sheet, count(*) AS rows_read,
    count(DISTINCT CASE WHEN NOT rr.blank AND rr.part_no <= k.parts_kept THEN rr.file_id || ':' || rr.cells END) AS rows_kept
  FROM rr LEFT JOIN kept_parts k ON k.submission_id = rr.submission_id AND k.sheet = rr.sheet
  GROUP BY 1, 2
)
SELECT k.submission_id, k.sheet, CAST(k.parts_found AS INTEGER), CAST(k.parts_kept AS INTEGER),
       COALESCE(c.rows_read, 0), COALESCE(c.rows_kept, 0)
FROM kept_parts k LEFT JOIN counts c USING (submission_id, sheet)
