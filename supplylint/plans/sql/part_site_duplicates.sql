-- Fully keyed part-site rows repeating an earlier row in every column but the qualified flag.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
p AS (SELECT part_sites.*, f.submission_id, f.part_no FROM part_sites LEFT JOIN files f USING (file_id)
      WHERE partner_name IS NOT NULL AND partner_part_number IS NOT NULL AND site_number IS NOT NULL
        AND activity IS NOT NULL AND recovery_time IS NOT NULL)
SELECT submission_id, file_id, row_no, 'duplicate_pname_ppart_snum' AS rule FROM (
  SELECT p.*, row_number() OVER (PARTITION BY submission_id, partner_name, partner_part_number, site_number,
    activity, recovery_time, alternate_site_number, alternate_site_bring_up_time ORDER BY part_no, row_no, file_id) AS r
  FROM p) WHERE r > 1
