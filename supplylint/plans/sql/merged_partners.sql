-- Repeated partners merged per (name, both emails, tier, parent): first row and highest scores.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
p AS (SELECT partners.*, f.submission_id, f.part_no FROM partners LEFT JOIN files f USING (file_id))
SELECT submission_id, partner_name, partner_contact_email, partner_emergency_contact_email, tier_level,
  higher_tier_partner, count(*) AS rows,
  arg_min(file_id, (part_no, row_no, file_id)) AS first_file_id,
  arg_min(row_no, (part_no, row_no, file_id)) AS first_row_no,
  CAST(max(CASE WHEN regexp_full_match(trim(financial_risk_1_credit_risk_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(financial_risk_1_credit_risk_score, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(financial_risk_2_health_risk_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(financial_risk_2_health_risk_score, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(financial_risk_3_debt_rating_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(financial_risk_3_debt_rating_score, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(financial_risk_4_z_risk_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(financial_risk_4_z_risk_score, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(partner_custom_defined_risk_score_1, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(partner_custom_defined_risk_score_1, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(partner_custom_defined_risk_score_2, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(partner_custom_defined_risk_score_2, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(partner_custom_defined_risk_score_3, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(partner_custom_defined_risk_score_3, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(partner_custom_defined_risk_score_4, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(partner_custom_defined_risk_score_4, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2)),
  CAST(max(CASE WHEN regexp_full_match(trim(partner_custom_defined_risk_score_5, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN round(TRY_CAST(trim(partner_custom_defined_risk_score_5, ' ') AS DECIMAL(38, 18)), 2) END) AS DECIMAL(38, 2))
FROM p GROUP BY ALL
