-- Repeated sourcing lines and partner rows repeating a contact email pair, after the first.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
)
SELECT 'sourcing' AS sheet, submission_id, file_id, row_no, 'custpart_partnername_partnerpart_invalid' AS rule FROM (
  SELECT s.*, f.submission_id, row_number() OVER (PARTITION BY f.submission_id, part_number, partner_name,
    partner_part_number ORDER BY f.part_no, row_no, file_id) AS r
  FROM sourcing s LEFT JOIN files f USING (file_id)) WHERE r > 1
UNION ALL
SELECT 'partners', submission_id, file_id, row_no, 'partners_duplicate' FROM (
  SELECT p.*, f.submission_id, row_number() OVER (PARTITION BY f.submission_id, partner_contact_email,
    partner_emergency_contact_email ORDER BY f.part_no, row_no, file_id) AS r
  FROM partners p LEFT JOIN files f USING (file_id)) WHERE r > 1
