-- Every execution row whose part number (NULLs grouped) occurs on two or more rows.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
e AS (SELECT execution.*, f.submission_id FROM execution LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'duplicate_part' AS rule, 'warning' AS severity FROM (
  SELECT e.*, count(*) OVER (PARTITION BY submission_id, part_number) AS n FROM e)
WHERE n >= 2
