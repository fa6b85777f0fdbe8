-- Findings of the customer contact rules, one row per contact row and rule that fires.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
c AS (SELECT contacts.*, f.submission_id, f.part_no FROM contacts LEFT JOIN files f USING (file_id)),
flags AS (
  SELECT c.*,
    CASE WHEN contact_email_address IS NOT NULL THEN row_number() OVER (
      PARTITION BY submission_id, name_of_contact, contact_email_address ORDER BY part_no, row_no, file_id) END AS pair_rank,
    count(DISTINCT name_of_contact) OVER (PARTITION BY submission_id, contact_email_address) AS names
  FROM c
)
SELECT submission_id, file_id, row_no, 'name_blank' AS rule, 'error' AS severity FROM flags
  WHERE contact_email_address IS NOT NULL AND name_of_contact IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'email_blank', 'error' FROM flags
  WHERE name_of_contact IS NOT NULL AND contact_email_address IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'email_name_null_provided', 'error' FROM flags
  WHERE contact_phone_number IS NOT NULL AND name_of_contact IS NULL AND contact_email_address IS NULL
UNION ALL SELECT submission_id, file_id, row_no, 'email_invalid', 'error' FROM flags
  WHERE contact_email_address IS NOT NULL AND NOT regexp_full_match(contact_email_address,
    '[A-Za-z0-9_]+([.-][A-Za-z0-9_]+)*@[A-Za-z0-9_]+([.-][A-Za-z0-9_]+)*\.[A-Za-z0-9_]{2,3}')
UNION ALL SELECT submission_id, file_id, row_no, 'duplicate_cust_contact_info_tab', 'warning' FROM flags
  WHERE pair_rank > 1
UNION ALL SELECT submission_id, file_id, row_no, 'duplicate_email_diff_contact_tab', 'warning' FROM flags
  WHERE contact_email_address IS NOT NULL AND names >= 2
