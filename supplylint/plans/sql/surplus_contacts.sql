-- Contact rows that deduplication on (name, email) removes, keeping the earliest.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
c AS (SELECT contacts.*, f.submission_id, f.part_no FROM contacts LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no FROM (
  SELECT c.*, row_number() OVER (PARTITION BY submission_id, name_of_contact, contact_email_address
                                 ORDER BY part_no, row_no, file_id) AS r FROM c)
WHERE r > 1
