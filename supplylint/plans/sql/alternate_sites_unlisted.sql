-- Site rows whose alternate site is not listed, or is listed only for other partners.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
s AS (SELECT sites.*, f.submission_id FROM sites LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'alt_site_absent' AS rule FROM s x
WHERE alternate_site_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s y WHERE y.submission_id = x.submission_id AND y.site_number = x.alternate_site_number)
UNION ALL
SELECT submission_id, file_id, row_no, 'partner_different' FROM s x
WHERE alternate_site_number IS NOT NULL
  AND EXISTS (SELECT 1 FROM s y WHERE y.submission_id = x.submission_id AND y.site_number = x.alternate_site_number)
  AND NOT EXISTS (SELECT 1 FROM s y WHERE y.submission_id = x.submission_id AND y.site_number = x.alternate_site_number
                  AND y.partner_name = x.partner_name)
