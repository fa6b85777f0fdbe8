-- Site rows with an incomplete or malformed emergency contact, or a malformed DUNS number.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
s AS (SELECT sites.*, f.submission_id FROM sites LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'emergency_contact_name_blank' AS rule FROM s
  WHERE site_emergency_contact_email IS NOT NULL AND site_emergency_contact_name IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'emergency_contact_email_blank' FROM s
  WHERE site_emergency_contact_name IS NOT NULL AND site_emergency_contact_email IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'emergency_contact_name_email_required' FROM s
  WHERE site_emergency_contact_work_phone IS NOT NULL AND site_emergency_contact_name IS NULL
    AND site_emergency_contact_email IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'emergency_contact_email_invalid' FROM s
  WHERE site_emergency_contact_email IS NOT NULL AND NOT (
    length(trim(site_emergency_contact_email, ' ')) <= 254 AND regexp_full_match(trim(site_emergency_contact_email, ' '),
      '[A-Za-z0-9&\-_.'']+@[A-Za-z0-9\-]{1,63}(\.[A-Za-z0-9\-&''_]{2,}){1,6}'))
UNION ALL SELECT submission_id, file_id, row_no, 'invalid_duns' FROM s
  WHERE site_duns_number IS NOT NULL
    AND NOT regexp_full_match(regexp_replace(trim(site_duns_number, ' '), '\.0$', ''), '[0-9]{1,9}')
