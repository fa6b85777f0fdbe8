-- Per submission and partner: sourcing rows, total valid spend and unreadable spends.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
s AS (
  SELECT f.submission_id, s.partner_name, s.annual_spend_on_partner_part AS spend,
    trim(replace(replace(s.annual_spend_on_partner_part, '$', ''), ',', ''), ' ') AS t
  FROM sourcing s JOIN files f USING (file_id) WHERE s.partner_name IS NOT NULL
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(t AS DECIMAL(38, 12)) >= 0
                  AND TRY_CAST(t AS DECIMAL(38, 12)) < 1000000000000 THEN TRY_CAST(t AS DECIMAL(38, 12)) END AS amount
  FROM s
)
SELECT submission_id, partner_name, count(*) AS rows,
  CAST(COALESCE(sum(amount), 0) AS DECIMAL(38, 6)) AS spend,
  count(*) FILTER (WHERE spend IS NOT NULL AND amount IS NULL) AS invalid_spends
FROM v GROUP BY 1, 2
