-- Partner rows whose type is missing or not in the partner-type picklist.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files)
SELECT f.submission_id, p.file_id, p.row_no, 'partner_type_picklist' AS rule
FROM partners p LEFT JOIN files f USING (file_id)
WHERE p.partner_type IS NULL
   OR p.partner_type NOT IN (SELECT value FROM picklists WHERE list_name = 'partner_type')
