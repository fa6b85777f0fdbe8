-- Findings of the site-to-site link rules, one row per link row and rule that fires.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
l AS (SELECT site_links.*, f.submission_id, f.part_no FROM site_links LEFT JOIN files f USING (file_id)),
s AS (SELECT sites.*, f.submission_id FROM sites JOIN files f USING (file_id)),
p AS (SELECT sourcing.*, f.submission_id FROM sourcing JOIN files f USING (file_id)),
flags AS (
  SELECT l.*,
    EXISTS (SELECT 1 FROM s WHERE s.submission_id = l.submission_id) AS has_sites,
    EXISTS (SELECT 1 FROM p WHERE p.submission_id = l.submission_id) AS has_sourcing,
    EXISTS (SELECT 1 FROM s WHERE s.submission_id = l.submission_id AND s.site_number = l.from_site_number) AS origin_known,
    EXISTS (SELECT 1 FROM s WHERE s.submission_id = l.submission_id AND s.site_number = l.to_site_number) AS dest_known,
    EXISTS (SELECT 1 FROM p WHERE p.submission_id = l.submission_id AND p.partner_part_number = l.partner_part_number) AS part_known,
    EXISTS (SELECT 1 FROM p JOIN s ON p.submission_id = s.submission_id AND p.partner_name = s.partner_name
            WHERE p.submission_id = l.submission_id AND p.partner_part_number = l.partner_part_number
              AND s.site_number = l.from_site_number) AS shared,
    CASE WHEN from_site_number IS NOT NULL AND to_site_number IS NOT NULL THEN row_number() OVER (
      PARTITION BY submission_id, from_site_number, to_site_number ORDER BY part_no, row_no, file_id) END AS link_rank
  FROM l
)
SELECT submission_id, file_id, row_no, 'from_site_number_blank' AS rule FROM flags WHERE from_site_number IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'from_site_number_absent' FROM flags
  WHERE has_sites AND from_site_number IS NOT NULL AND NOT origin_known
UNION ALL SELECT submission_id, file_id, row_no, 'to_site_number_blank' FROM flags WHERE to_site_number IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'to_site_number_absent' FROM flags
  WHERE has_sites AND to_site_number IS NOT NULL AND NOT dest_known
UNION ALL SELECT submission_id, file_id, row_no, 'identical_fromsite_tosite' FROM flags WHERE from_site_number = to_site_number
UNION ALL SELECT submission_id, file_id, row_no, 'duplicate_fromsite_tosite' FROM flags WHERE link_rank > 1
UNION ALL SELECT submission_id, file_id, row_no, 'partner_part_absent' FROM flags
  WHERE NOT has_sourcing OR (partner_part_number IS NOT NULL AND NOT part_known)
UNION ALL SELECT submission_id, file_id, row_no, 'partner_part_invalid' FROM flags
  WHERE part_known AND origin_known AND NOT shared
