-- Filled partner risk-score cells that are not numbers, with column and value.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
cells AS (
  SELECT f.submission_id, p.file_id, p.row_no,
    unnest(['financial_risk_1_credit_risk_score', 'financial_risk_2_health_risk_score', 'financial_risk_3_debt_rating_score',
            'financial_risk_4_z_risk_score', 'partner_custom_defined_risk_score_1', 'partner_custom_defined_risk_score_2',
            'partner_custom_defined_risk_score_3', 'partner_custom_defined_risk_score_4', 'partner_custom_defined_risk_score_5']) AS "column",
    unnest([financial_risk_1_credit_risk_score, financial_risk_2_health_risk_score, financial_risk_3_debt_rating_score,
            financial_risk_4_z_risk_score, partner_custom_defined_risk_score_1, partner_custom_defined_risk_score_2,
            partner_custom_defined_risk_score_3, partner_custom_defined_risk_score_4, partner_custom_defined_risk_score_5]) AS value
  FROM partners p LEFT JOIN files f USING (file_id)
)
SELECT submission_id, file_id, row_no, "column", value FROM cells
WHERE value IS NOT NULL AND NOT regexp_full_match(trim(value, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
