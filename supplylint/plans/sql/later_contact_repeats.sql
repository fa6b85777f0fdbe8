-- Contacts with an email that a later row of the same (name, email) pair repeats.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
c AS (SELECT contacts.*, f.submission_id, f.part_no FROM contacts LEFT JOIN files f USING (file_id)
      WHERE contact_email_address IS NOT NULL)
SELECT submission_id, file_id, row_no FROM (
  SELECT c.*, row_number() OVER (PARTITION BY submission_id, name_of_contact, contact_email_address
                                 ORDER BY part_no DESC, row_no DESC, file_id DESC) AS r FROM c)
WHERE r > 1
