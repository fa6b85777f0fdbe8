-- Site rows with missing, malformed or inconsistent activity, recovery and alternate-site data.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
s AS (SELECT sites.*, f.submission_id,
        CASE WHEN regexp_full_match(trim(recovery_time, ' '), '[0-9]+') THEN TRY_CAST(trim(recovery_time, ' ') AS DECIMAL(38, 0)) END AS rec,
        CASE WHEN regexp_full_match(trim(alternate_site_bring_up_time, ' '), '[0-9]+') THEN TRY_CAST(trim(alternate_site_bring_up_time, ' ') AS DECIMAL(38, 0)) END AS bring
      FROM sites LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'site_activity_blank' AS rule FROM s WHERE recovery_time IS NOT NULL AND activity IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'recovery_time_blank' FROM s WHERE activity IS NOT NULL AND recovery_time IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'recovery_time_invalid' FROM s
  WHERE recovery_time IS NOT NULL AND NOT COALESCE(rec BETWEEN 1 AND 52, FALSE)
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_blank' FROM s
  WHERE alternate_site_bring_up_time IS NOT NULL AND alternate_site_number IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_bringuptime_blank' FROM s
  WHERE alternate_site_number IS NOT NULL AND alternate_site_bring_up_time IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_bringuptime_invalid' FROM s
  WHERE alternate_site_bring_up_time IS NOT NULL AND NOT COALESCE(bring BETWEEN 1 AND 51, FALSE)
UNION ALL SELECT submission_id, file_id, row_no, 'bringuptime_greater_recoverytime' FROM s WHERE bring >= rec
UNION ALL SELECT submission_id, file_id, row_no, 'altsite_primarysite_same' FROM s WHERE alternate_site_number = site_number
