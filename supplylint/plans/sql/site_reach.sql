-- Per origin site: sites reachable through links (itself excluded) and whether it lies on a cycle.
WITH RECURSIVE files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
edges AS (SELECT DISTINCT f.submission_id, l.from_site_number AS src, l.to_site_number AS dst
          FROM site_links l LEFT JOIN files f USING (file_id)
          WHERE l.from_site_number IS NOT NULL AND l.to_site_number IS NOT NULL),
reach(submission_id, src, dst) AS (
  SELECT submission_id, src, dst FROM edges
  UNION
  SELECT r.submission_id, r.src, e.dst FROM reach r
  JOIN edges e ON e.submission_id IS NOT DISTINCT FROM r.submission_id AND e.src = r.dst
)
SELECT submission_id, src AS site_number, count(*) FILTER (WHERE dst <> src) AS reachable,
       bool_or(dst = src) AS in_cycle
FROM reach GROUP BY 1, 2
