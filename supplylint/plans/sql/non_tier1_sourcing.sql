-- Sourcing rows whose partner is not a tier-1 partner of the submission.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
t1 AS (SELECT f.submission_id, p.partner_name FROM partners p JOIN files f USING (file_id)
       WHERE trim(p.tier_level, ' ') = '1')
SELECT f.submission_id, s.file_id, s.row_no, 'partner_name_invalid' AS rule
FROM sourcing s LEFT JOIN files f USING (file_id)
WHERE s.partner_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM t1 WHERE t1.submission_id = f.submission_id AND t1.partner_name = s.partner_name)
