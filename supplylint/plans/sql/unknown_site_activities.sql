-- Site and part-site rows whose given activity is not in the site-activity picklist.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
allowed AS (SELECT value FROM picklists WHERE list_name = 'site_activity')
SELECT 'sites' AS sheet, f.submission_id, s.file_id, s.row_no, 'site_activity_invalid' AS rule
FROM sites s LEFT JOIN files f USING (file_id)
WHERE s.activity IS NOT NULL AND s.activity NOT IN (SELECT value FROM allowed)
UNION ALL
SELECT 'part_sites', f.submission_id, s.file_id, s.row_no, 'activity_picklist'
FROM part_sites s LEFT JOIN files f USING (file_id)
WHERE s.activity IS NOT NULL AND s.activity NOT IN (SELECT value FROM allowed)
