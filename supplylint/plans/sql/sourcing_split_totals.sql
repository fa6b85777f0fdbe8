-- Sourcing rows of parts whose numeric splits do not total exactly 100.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
s AS (SELECT sourcing.*, f.submission_id,
        CASE WHEN regexp_full_match(trim(split, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(trim(split, ' ') AS DECIMAL(38, 18)) END AS v
      FROM sourcing LEFT JOIN files f USING (file_id)),
t AS (SELECT submission_id, part_number, count(v) AS n, sum(v) AS total FROM s
      WHERE part_number IS NOT NULL GROUP BY 1, 2)
SELECT s.submission_id, s.file_id, s.row_no, 'split_sum_invalid' AS rule
FROM s JOIN t ON t.submission_id IS NOT DISTINCT FROM s.submission_id AND t.part_number = s.part_number
WHERE t.n > 0 AND t.total <> 100
