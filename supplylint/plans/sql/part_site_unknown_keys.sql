-- Part-site rows with a blank or unlisted partner, partner part or site.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
x AS (SELECT part_sites.*, f.submission_id FROM part_sites LEFT JOIN files f USING (file_id)),
pa AS (SELECT partners.partner_name, f.submission_id FROM partners JOIN files f USING (file_id)),
so AS (SELECT sourcing.partner_part_number, f.submission_id FROM sourcing JOIN files f USING (file_id)),
si AS (SELECT sites.site_number, f.submission_id FROM sites JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'partner_name_blank' AS rule FROM x WHERE partner_name IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'partner_part_blank' FROM x WHERE partner_part_number IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'site_number_blank' FROM x WHERE site_number IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'partner_name_absent' FROM x
  WHERE NOT EXISTS (SELECT 1 FROM pa WHERE pa.submission_id = x.submission_id)
     OR (partner_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pa WHERE pa.submission_id = x.submission_id AND pa.partner_name = x.partner_name))
UNION ALL SELECT submission_id, file_id, row_no, 'partner_part_absent' FROM x
  WHERE NOT EXISTS (SELECT 1 FROM so WHERE so.submission_id = x.submission_id)
     OR (partner_part_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM so WHERE so.submission_id = x.submission_id AND so.partner_part_number = x.partner_part_number))
UNION ALL SELECT submission_id, file_id, row_no, 'site_number_absent' FROM x
  WHERE NOT EXISTS (SELECT 1 FROM si WHERE si.submission_id = x.submission_id)
     OR (site_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM si WHERE si.submission_id = x.submission_id AND si.site_number = x.site_number))
