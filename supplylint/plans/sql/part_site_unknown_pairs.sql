-- Part-site rows whose partner-part, partner-site or partner-alternate pair the parents lack.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
x AS (SELECT part_sites.*, f.submission_id FROM part_sites LEFT JOIN files f USING (file_id)),
so AS (SELECT sourcing.partner_name, sourcing.partner_part_number, f.submission_id FROM sourcing JOIN files f USING (file_id)),
si AS (SELECT sites.partner_name, sites.site_number, f.submission_id FROM sites JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'partner_part_same' AS rule FROM x
  WHERE partner_name IS NOT NULL AND partner_part_number IS NOT NULL
    AND EXISTS (SELECT 1 FROM so WHERE so.submission_id = x.submission_id)
    AND NOT EXISTS (SELECT 1 FROM so WHERE so.submission_id = x.submission_id AND so.partner_name = x.partner_name
                    AND so.partner_part_number = x.partner_part_number)
UNION ALL SELECT submission_id, file_id, row_no, 'partner_not_same_for_site' FROM x
  WHERE partner_name IS NOT NULL AND site_number IS NOT NULL
    AND EXISTS (SELECT 1 FROM si WHERE si.submission_id = x.submission_id)
    AND NOT EXISTS (SELECT 1 FROM si WHERE si.submission_id = x.submission_id AND si.partner_name = x.partner_name
                    AND si.site_number = x.site_number)
UNION ALL SELECT submission_id, file_id, row_no, 'partner_not_same_for_alt_site' FROM x
  WHERE partner_name IS NOT NULL AND site_number IS NOT NULL AND alternate_site_number IS NOT NULL
    AND EXISTS (SELECT 1 FROM si WHERE si.submission_id = x.submission_id)
    AND NOT EXISTS (SELECT 1 FROM si WHERE si.submission_id = x.submission_id AND si.partner_name = x.partner_name
                    AND si.site_number = x.alternate_site_number)
