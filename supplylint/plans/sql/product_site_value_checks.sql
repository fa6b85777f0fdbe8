-- Product-site rows with blank keys, malformed recovery times or splits, or repeated entries.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
p AS (SELECT product_sites.*, f.submission_id, f.part_no,
        row_number() OVER (PARTITION BY f.submission_id, product_name, site_number, activity, recovery_time
                           ORDER BY f.part_no, row_no, file_id) AS r
      FROM product_sites LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'product_name_blank' AS rule FROM p WHERE product_name IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'site_number_blank' FROM p WHERE site_number IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'activity_blank' FROM p WHERE activity IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'recovery_time_blank' FROM p WHERE activity IS NOT NULL AND recovery_time IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'recovery_time_invalid' FROM p
  WHERE recovery_time IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(recovery_time, ' '), '[0-9]+')
    AND TRY_CAST(trim(recovery_time, ' ') AS DECIMAL(38, 0)) BETWEEN 1 AND 52, FALSE)
UNION ALL SELECT submission_id, file_id, row_no, 'split_invalid' FROM p
  WHERE revenue_split IS NOT NULL AND NOT COALESCE(regexp_full_match(trim(revenue_split, ' '), '[0-9]+')
    AND TRY_CAST(trim(revenue_split, ' ') AS DECIMAL(38, 0)) BETWEEN 0 AND 100, FALSE)
UNION ALL SELECT submission_id, file_id, row_no, 'duplicate_product_site_activity' FROM p WHERE r > 1
