-- Part-site rows with missing, malformed, self-referencing or inconsistent recovery and alternates.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
x AS (SELECT part_sites.*, f.submission_id,
        CASE WHEN regexp_full_match(trim(recovery_time, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(recovery_time, ' ') AS DECIMAL(38, 18)) END AS rec,
        CASE WHEN regexp_full_match(trim(alternate_site_bring_up_time, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(alternate_site_bring_up_time, ' ') AS DECIMAL(38, 18)) END AS bring
      FROM part_sites LEFT JOIN files f USING (file_id)),
si AS (SELECT sites.site_number, f.submission_id FROM sites JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'recovery_time_blank' AS rule FROM x WHERE activity IS NOT NULL AND recovery_time IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'recovery_time_invalid' FROM x
  WHERE recovery_time IS NOT NULL AND NOT COALESCE(rec BETWEEN 1 AND 52, FALSE)
UNION ALL SELECT submission_id, file_id, row_no, 'alt_site_number_absent' FROM x
  WHERE alternate_site_number IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM si WHERE si.submission_id = x.submission_id AND si.site_number = x.alternate_site_number)
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_primarysite_same' FROM x WHERE alternate_site_number = site_number
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_blank' FROM x
  WHERE alternate_site_bring_up_time IS NOT NULL AND alternate_site_number IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_bringuptime_blank' FROM x
  WHERE alternate_site_number IS NOT NULL AND alternate_site_bring_up_time IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_bringuptime_invalid' FROM x
  WHERE alternate_site_bring_up_time IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(alternate_site_bring_up_time, ' '), '[0-9]+')
    AND TRY_CAST(trim(alternate_site_bring_up_time, ' ') AS DECIMAL(38, 0)) BETWEEN 1 AND 51, FALSE)
UNION ALL SELECT submission_id, file_id, row_no, 'bringuptime_greater_recoverytime' FROM x WHERE bring >= rec
