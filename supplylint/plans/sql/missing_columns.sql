-- Required columns each landed sheet file's header row lacks (supplier headers resolved,
-- the execution sheet's "3M Demand"/"6M Demand" wording accepted, contact headers matched by pattern).
WITH tabs(tab, sheet) AS (VALUES ('1. Partners', 'partners'), ('1. Suppliers', 'partners'),
  ('2. Part sourcing', 'sourcing'), ('3. BOM and Alt Parts', 'bom'), ('3. BOM', 'bom'), ('4. Product', 'products'),
  ('5. Executional Details', 'execution'), ('6. Site List', 'sites'), ('7. Product - Site Map', 'product_sites'),
  ('8. Part - Site Map', 'part_sites'), ('9. Customer Contact Information', 'contacts'),
  ('11. Site to Site Mapping', 'site_links')),
required(sheet, col) AS (
  SELECT 'partners', unnest(['partner_name', 'partner_external_id', 'partner_type', 'partner_approval_status', 'category', 'partner_head_quarters_address', 'partner_contact_name', 'partner_contact_email', 'partner_contact_work_phone', 'partner_contact_title', 'supply_chain_mapping_required', 'bcp_required', 'conflict_minerals_required', 'corporate_social_responsibility_required', 'capacity_risk_survey_required', 'change_notification_required', 'financial_risk_1_credit_risk_score', 'financial_risk_2_health_risk_score', 'financial_risk_3_debt_rating_score', 'financial_risk_4_z_risk_score', 'partner_custom_defined_risk_score_1', 'partner_custom_defined_risk_score_2', 'partner_custom_defined_risk_score_3', 'partner_custom_defined_risk_score_4', 'partner_custom_defined_risk_score_5', 'name_of_escalation_manager_1', 'name_of_escalation_manager_2', 'name_of_escalation_manager_3', 'partner_emergency_contact_name', 'partner_emergency_contact_email', 'partner_emergency_contact_work_phone', 'partner_duns_number', 'tier_level', 'higher_tier_partner'])
  UNION ALL SELECT 'sourcing', unnest(['part_number', 'description', 'type', 'part_category', 'partner_name', 'partner_part_number', 'qualification_status', 'alternate_mpn_number_1', 'alternate_mpn_number_2', 'alternate_mpn_number_3', 'alternate_mpn_number_4', 'alternate_mpn_number_5', 'sourcing', 'split', 'part_custom_defined_risk_score_1', 'part_custom_defined_risk_score_2', 'part_custom_defined_risk_score_3', 'part_custom_defined_risk_score_4', 'part_custom_defined_risk_score_5', 'supply_chain_mapping_required', 'conflict_minerals_required', 'change_notification_required', 'annual_spend_on_partner_part'])
  UNION ALL SELECT 'bom', unnest(['product_name', 'part_number', 'alternate_part_number'])
  UNION ALL SELECT 'products', unnest(['product_hierarchy_level_1', 'product_hierarchy_level_2', 'product_hierarchy_level_3', 'product_hierarchy_level_4', 'product_hierarchy_level_5', 'product_hierarchy_level_6', 'product_name', 'product_description', 'revenue_q1', 'revenue_q2', 'revenue_q3', 'revenue_q4', 'fg_inventory_weeks', 'bi_income_q1', 'bi_income_q2', 'bi_income_q3', 'bi_income_q4', 'operating_profit_q1', 'operating_profit_q2', 'operating_profit_q3', 'operating_profit_q4'])
  UNION ALL SELECT 'execution', unnest(['part_number', 'demand_3m', 'demand_6m', 'inventory_on_hand', 'inventory_on_order', 'reduced_lead_time', 'full_lead_time', 'type_of_procurement_method', 'company_part_custom_defined_risk_score_1', 'company_part_custom_defined_risk_score_2', 'company_part_custom_defined_risk_score_3', 'company_part_custom_defined_risk_score_4', 'company_part_custom_defined_risk_score_5'])
  UNION ALL SELECT 'sites', unnest(['site_number', 'street_address_1', 'street_address_2', 'city', 'state_province', 'postal_zip_code', 'country', 'site_ownership', 'activity', 'recovery_time', 'alternate_site_number', 'alternate_site_bring_up_time', 'partner_name', 'subcontractor_name', 'site_duns_number', 'site_emergency_contact_name', 'site_emergency_contact_email', 'site_emergency_contact_work_phone'])
  UNION ALL SELECT 'product_sites', unnest(['product_name', 'alt_site_qualified_y_n', 'site_number', 'activity', 'recovery_time', 'revenue_split'])
  UNION ALL SELECT 'part_sites', unnest(['partner_name', 'partner_part_number', 'alt_site_qualified', 'site_number', 'activity', 'recovery_time', 'alternate_site_number', 'alternate_site_bring_up_time'])
  UNION ALL SELECT 'contacts', unnest(['name_of_contact', 'contact_email_address', 'contact_phone_number', 'contact_title', 'user_type', 'receive_emails', 'receive_impact_notifications'])
  UNION ALL SELECT 'site_links', unnest(['from_site_number', 'to_site_number', 'partner_part_number'])
),
files AS (
  SELECT DISTINCT ON (file_id) file_id, submission_id, headers, regexp_replace(source_sheet, '\([1-9][0-9]*\)$', '') AS tab
  FROM landed_files
),
headers AS (
  SELECT f.file_id, f.submission_id, t.sheet,
    unnest(CASE WHEN f.tab = '1. Suppliers'
      THEN list_transform(f.headers, lambda h: replace(CASE WHEN h = 'Supplier Category' THEN 'Category' ELSE h END, 'Supplier', 'Partner'))
      ELSE f.headers END) AS header
  FROM files f JOIN tabs t USING (tab)
),
canon AS (
  SELECT file_id, submission_id, sheet,
    regexp_replace(regexp_replace(replace(lower(header), '#', ' number '), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS c
  FROM headers
),
present AS (
  SELECT file_id, CASE
    WHEN c = '3m_demand' THEN 'demand_3m'
    WHEN c = '6m_demand' THEN 'demand_6m'
    WHEN sheet = 'contacts' AND c LIKE '%\_user\_type' ESCAPE '\' THEN 'user_type'
    WHEN sheet = 'contacts' AND c LIKE 'receive\_%' ESCAPE '\' AND c LIKE '%\_impact\_notifications' ESCAPE '\' THEN 'receive_impact_notifications'
    WHEN sheet = 'contacts' AND c LIKE 'receive\_%' ESCAPE '\' AND c LIKE '%\_emails' ESCAPE '\' THEN 'receive_emails'
    ELSE c END AS col
  FROM canon
)
SELECT f.file_id, f.submission_id, t.sheet, r.col AS "column"
FROM files f JOIN tabs t USING (tab) JOIN required r ON r.sheet = t.sheet
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.file_id = f.file_id AND p.col = r.col)
