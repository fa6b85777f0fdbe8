-- Execution rows without a part, or with a part the submission's sourcing does not list.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
e AS (SELECT execution.*, f.submission_id FROM execution LEFT JOIN files f USING (file_id)),
s AS (SELECT sourcing.*, f.submission_id FROM sourcing JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'cust_part_blank' AS rule, 'error' AS severity FROM e WHERE part_number IS NULL
UNION ALL
SELECT submission_id, file_id, row_no, 'cust_part_invalid', 'warning' FROM e
WHERE part_number IS NOT NULL
  AND EXISTS (SELECT 1 FROM s WHERE s.submission_id = e.submission_id)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.submission_id = e.submission_id AND s.part_number = e.part_number)
