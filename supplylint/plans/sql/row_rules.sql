-- Findings of the single-row rules that need no other row, over all sheets that have them.
-- Columns: query, submission_id, file_id, row_no, rule.  Each query's rows are selected by the test.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
pa AS (SELECT partners.*, f.submission_id,
         CASE WHEN regexp_full_match(trim(tier_level, ' '), '[0-9]+') AND TRY_CAST(trim(tier_level, ' ') AS DECIMAL(38, 0)) >= 1
              THEN TRY_CAST(trim(tier_level, ' ') AS DECIMAL(38, 0)) END AS tier
       FROM partners LEFT JOIN files f USING (file_id)),
so AS (SELECT sourcing.*, f.submission_id FROM sourcing LEFT JOIN files f USING (file_id)),
pr AS (SELECT products.*, f.submission_id FROM products LEFT JOIN files f USING (file_id)),
ex AS (SELECT execution.*, f.submission_id FROM execution LEFT JOIN files f USING (file_id)),
si AS (SELECT sites.*, f.submission_id FROM sites LEFT JOIN files f USING (file_id))
SELECT 'partner_contact_checks' AS query, submission_id, file_id, row_no, 'partner_contact_name_blank' AS rule FROM pa WHERE partner_contact_email IS NOT NULL AND partner_contact_name IS NULL
UNION ALL SELECT 'partner_contact_checks', submission_id, file_id, row_no, 'partner_contact_email_blank' FROM pa WHERE partner_contact_name IS NOT NULL AND partner_contact_email IS NULL
UNION ALL SELECT 'partner_contact_checks', submission_id, file_id, row_no, 'partner_contact_name_email_blank' FROM pa WHERE partner_contact_work_phone IS NOT NULL AND partner_contact_name IS NULL AND partner_contact_email IS NULL
UNION ALL SELECT 'partner_contact_checks', submission_id, file_id, row_no, 'emergency_contact_name_blank' FROM pa WHERE partner_emergency_contact_email IS NOT NULL AND partner_emergency_contact_name IS NULL
UNION ALL SELECT 'partner_contact_checks', submission_id, file_id, row_no, 'emergency_contact_email_blank' FROM pa WHERE partner_emergency_contact_name IS NOT NULL AND partner_emergency_contact_email IS NULL
UNION ALL SELECT 'partner_contact_checks', submission_id, file_id, row_no, 'emergency_contact_name_email_blank' FROM pa WHERE partner_emergency_contact_work_phone IS NOT NULL AND partner_emergency_contact_name IS NULL AND partner_emergency_contact_email IS NULL
UNION ALL SELECT 'partner_tier_rules', submission_id, file_id, row_no, 'tier_level_invalid' FROM pa WHERE tier IS NULL
UNION ALL SELECT 'partner_tier_rules', submission_id, file_id, row_no, 'higher_tier_blank' FROM pa WHERE tier >= 2 AND higher_tier_partner IS NULL
UNION ALL SELECT 'partner_tier_rules', submission_id, file_id, row_no, 'higher_tier_empty' FROM pa WHERE tier = 1 AND higher_tier_partner IS NOT NULL
UNION ALL SELECT 'partner_tier_rules', submission_id, file_id, row_no, 'skip_categories' FROM pa WHERE tier >= 2 AND category IS NOT NULL
UNION ALL SELECT 'invalid_duns_numbers', submission_id, file_id, row_no, 'invalid_duns' FROM pa
  WHERE partner_duns_number IS NULL OR NOT regexp_full_match(regexp_replace(trim(partner_duns_number, ' '), '\.0$', ''), '[0-9]{1,9}')
UNION ALL SELECT 'invalid_partner_emails', submission_id, file_id, row_no, 'contact_email_invalid' FROM pa
  WHERE partner_contact_email IS NOT NULL AND NOT (length(trim(partner_contact_email, ' ')) <= 254 AND regexp_full_match(trim(partner_contact_email, ' '),
    '[A-Za-z0-9&\-_.'']+@[A-Za-z0-9\-]{1,63}(\.[A-Za-z0-9\-&''_]{2,}){1,6}'))
UNION ALL SELECT 'invalid_partner_emails', submission_id, file_id, row_no, 'emergency_contact_email_invalid' FROM pa
  WHERE partner_emergency_contact_email IS NOT NULL AND NOT (length(trim(partner_emergency_contact_email, ' ')) <= 254 AND regexp_full_match(trim(partner_emergency_contact_email, ' '),
    '[A-Za-z0-9&\-_.'']+@[A-Za-z0-9\-]{1,63}(\.[A-Za-z0-9\-&''_]{2,}){1,6}'))
UNION ALL SELECT 'sourcing_without_part_ids', submission_id, file_id, row_no, 'either_cpn_ppn' FROM so WHERE part_number IS NULL AND partner_part_number IS NULL
UNION ALL SELECT 'sourcing_without_part_ids', submission_id, file_id, row_no, 'customer_part_blank' FROM so WHERE part_number IS NULL
UNION ALL SELECT 'sourcing_without_part_ids', submission_id, file_id, row_no, 'partner_part_blank' FROM so WHERE partner_part_number IS NULL
UNION ALL SELECT 'sourcing_without_part_ids', submission_id, file_id, row_no, 'partner_name_blank' FROM so WHERE partner_name IS NULL
UNION ALL SELECT 'sourcing_bad_enumerations', submission_id, file_id, row_no, 'sourcing_field_invalid' FROM so
  WHERE sourcing IS NULL OR sourcing NOT IN ('Sole-Sourced', 'Multi-Sourced', 'Single-Sourced')
UNION ALL SELECT 'sourcing_bad_enumerations', submission_id, file_id, row_no, 'qualification_status_invalid' FROM so
  WHERE qualification_status IS NULL OR qualification_status NOT IN ('Qualified', 'In Progress', 'Going EoL')
UNION ALL SELECT 'sourcing_split_out_of_range', submission_id, file_id, row_no, 'split_invalid' FROM so
  WHERE part_number IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(split, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(trim(split, ' ') AS DECIMAL(38, 18)) BETWEEN 0 AND 100, FALSE)
UNION ALL SELECT 'fg_inventory_invalid', submission_id, file_id, row_no, 'fg_inventory_invalid' FROM pr
  WHERE NOT COALESCE(regexp_full_match(trim(fg_inventory_weeks, ' '), '[0-9]+')
    AND TRY_CAST(trim(fg_inventory_weeks, ' ') AS DECIMAL(38, 0)) BETWEEN 1 AND 52, FALSE)
UNION ALL SELECT 'revenue_out_of_range', submission_id, file_id, row_no, 'revenue_' || q || '_invalid' FROM (
  SELECT submission_id, file_id, row_no, unnest(['q1', 'q2', 'q3', 'q4']) AS q,
         unnest([revenue_q1, revenue_q2, revenue_q3, revenue_q4]) AS v FROM pr)
  WHERE v IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(replace(replace(v, '$', ''), ',', ''), ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(trim(replace(replace(v, '$', ''), ',', ''), ' ') AS DECIMAL(38, 18)) >= 0
    AND TRY_CAST(trim(replace(replace(v, '$', ''), ',', ''), ' ') AS DECIMAL(38, 18)) < 1000000000000, FALSE)
UNION ALL SELECT 'demand_stock_out_of_range', submission_id, file_id, row_no, r FROM (
  SELECT submission_id, file_id, row_no,
         unnest(['3m_demand_invalid', '6m_demand_invalid', 'inventory_onhand_invalid', 'inventory_onorder_invalid']) AS r,
         unnest([demand_3m, demand_6m, inventory_on_hand, inventory_on_order]) AS v FROM ex)
  WHERE v IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(replace(replace(v, '$', ''), ',', ''), ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    AND round(TRY_CAST(trim(replace(replace(v, '$', ''), ',', ''), ' ') AS DECIMAL(38, 18)), 0) BETWEEN 0 AND 1000000000, FALSE)
UNION ALL SELECT 'execution_scores_invalid', submission_id, file_id, row_no, 'part_custom_defined_risk' || i || '_invalid' FROM (
  SELECT submission_id, file_id, row_no, unnest([1, 2, 3, 4, 5]) AS i,
         unnest([company_part_custom_defined_risk_score_1, company_part_custom_defined_risk_score_2,
                 company_part_custom_defined_risk_score_3, company_part_custom_defined_risk_score_4,
                 company_part_custom_defined_risk_score_5]) AS v FROM ex)
  WHERE v IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(v, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    AND round(TRY_CAST(trim(v, ' ') AS DECIMAL(38, 18)), 2) BETWEEN 0.1 AND 10, FALSE)
UNION ALL SELECT 'partner_scores_invalid', submission_id, file_id, row_no, r FROM (
  SELECT submission_id, file_id, row_no,
         unnest(['financial_risk1_invalid', 'financial_risk2_invalid', 'financial_risk3_invalid', 'financial_risk4_invalid',
                 'custom_defined_risk1_invalid', 'custom_defined_risk2_invalid', 'custom_defined_risk3_invalid',
                 'custom_defined_risk4_invalid', 'custom_defined_risk5_invalid']) AS r,
         unnest([financial_risk_1_credit_risk_score, financial_risk_2_health_risk_score, financial_risk_3_debt_rating_score,
                 financial_risk_4_z_risk_score, partner_custom_defined_risk_score_1, partner_custom_defined_risk_score_2,
                 partner_custom_defined_risk_score_3, partner_custom_defined_risk_score_4,
                 partner_custom_defined_risk_score_5]) AS v FROM pa)
  WHERE NOT COALESCE(regexp_full_match(trim(v, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    AND round(TRY_CAST(trim(v, ' ') AS DECIMAL(38, 18)), 2) BETWEEN 1 AND 10, FALSE)
UNION ALL SELECT 'lead_time_order_violations', submission_id, file_id, row_no, 'reduce_lead_less_full_lead' FROM ex
  WHERE regexp_full_match(trim(reduced_lead_time, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(trim(full_lead_time, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(trim(reduced_lead_time, ' ') AS DECIMAL(38, 18)) >= TRY_CAST(trim(full_lead_time, ' ') AS DECIMAL(38, 18))
UNION ALL SELECT 'lead_time_not_whole', submission_id, file_id, row_no, 'reduced_lead_time_invalid' FROM ex
  WHERE reduced_lead_time IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(reduced_lead_time, ' '), '[0-9]+')
    AND TRY_CAST(trim(reduced_lead_time, ' ') AS DECIMAL(38, 0)) BETWEEN 1 AND 51, FALSE)
UNION ALL SELECT 'lead_time_not_whole', submission_id, file_id, row_no, 'full_lead_time_invalid' FROM ex
  WHERE full_lead_time IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(full_lead_time, ' '), '[0-9]+')
    AND TRY_CAST(trim(full_lead_time, ' ') AS DECIMAL(38, 0)) BETWEEN 1 AND 52, FALSE)
UNION ALL SELECT 'sites_missing_address', submission_id, file_id, row_no, r FROM (
  SELECT submission_id, file_id, row_no,
         unnest(['site_number_blank', 'partner_name_blank', 'street_address1_blank', 'city_blank', 'state_province_blank', 'country_blank']) AS r,
         unnest([site_number, partner_name, street_address_1, city, state_province, country]) AS v FROM si)
  WHERE v IS NULL
UNION ALL SELECT 'invalid_site_numbers', submission_id, file_id, row_no, 'site_number_invalid' FROM si
  WHERE site_number IS NOT NULL AND NOT regexp_full_match(site_number, '[A-Za-z0-9]+')
