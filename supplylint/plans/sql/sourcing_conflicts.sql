-- Sourcing rows whose part has several categories or descriptions, or whose partner part has several spends.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
s AS (SELECT sourcing.*, f.submission_id FROM sourcing LEFT JOIN files f USING (file_id)),
c AS (
  SELECT s.*,
    count(DISTINCT part_category) OVER (PARTITION BY submission_id, part_number) AS categories,
    count(DISTINCT lower(description)) OVER (PARTITION BY submission_id, part_number) AS descriptions,
    count(DISTINCT annual_spend_on_partner_part) OVER (PARTITION BY submission_id, partner_part_number) AS spends
  FROM s
)
SELECT submission_id, file_id, row_no, 'part_category_unique' AS rule, 'error' AS severity FROM c
  WHERE part_number IS NOT NULL AND categories >= 2
UNION ALL SELECT submission_id, file_id, row_no, 'multiple_description', 'warning' FROM c
  WHERE part_number IS NOT NULL AND descriptions >= 2
UNION ALL SELECT submission_id, file_id, row_no, 'multiple_spends', 'warning' FROM c
  WHERE partner_part_number IS NOT NULL AND spends >= 2
