-- Partner rows whose name carries two or more different partner types in its submission.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
p AS (SELECT partners.*, f.submission_id FROM partners LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'partner_type_unique' AS rule FROM (
  SELECT p.*, count(DISTINCT partner_type) OVER (PARTITION BY submission_id, partner_name) AS types FROM p)
WHERE partner_name IS NOT NULL AND types >= 2
