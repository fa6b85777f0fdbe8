-- Per submission and partner (NULL its own group): sourcing rows and rows with a partner part.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files)
SELECT f.submission_id, s.partner_name, count(*) AS rows, count(s.partner_part_number) AS partner_parts
FROM sourcing s LEFT JOIN files f USING (file_id) GROUP BY 1, 2
