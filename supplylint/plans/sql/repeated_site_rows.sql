-- Site rows repeating an earlier row in all columns but ownership and contact name and phone.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
s AS (SELECT sites.*, f.submission_id, f.part_no FROM sites LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'site_list_duplicate_warning' AS rule FROM (
  SELECT s.*, row_number() OVER (PARTITION BY submission_id, site_number, street_address_1, street_address_2,
      city, state_province, postal_zip_code, country, activity, recovery_time, alternate_site_number,
      alternate_site_bring_up_time, partner_name, subcontractor_name, site_duns_number, site_emergency_contact_email
      ORDER BY part_no, row_no, file_id) AS r FROM s)
WHERE r > 1
