-- Sourcing rows that name a part but give no description.
SELECT file_id, row_no, part_number FROM sourcing WHERE part_number IS NOT NULL AND description IS NULL
