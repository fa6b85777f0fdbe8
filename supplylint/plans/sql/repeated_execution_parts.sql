-- Part numbers (NULL as its own group) on two or more execution rows of a submission.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files)
SELECT f.submission_id, e.part_number, count(*) AS occurrences
FROM execution e LEFT JOIN files f USING (file_id)
GROUP BY 1, 2 HAVING count(*) >= 2
