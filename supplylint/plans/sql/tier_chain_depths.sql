-- Fewest steps from each partner up its higher-tier chain to a partner with no parent.
WITH RECURSIVE files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
p AS (SELECT f.submission_id, partners.partner_name, partners.higher_tier_partner
      FROM partners LEFT JOIN files f USING (file_id)),
names AS (SELECT DISTINCT submission_id, partner_name AS v FROM p WHERE partner_name IS NOT NULL),
edges AS (SELECT DISTINCT submission_id, partner_name AS src, higher_tier_partner AS dst FROM p
          WHERE partner_name IS NOT NULL AND higher_tier_partner IS NOT NULL),
verts AS (SELECT submission_id, v FROM names UNION SELECT submission_id, src FROM edges UNION SELECT submission_id, dst FROM edges),
sinks AS (SELECT submission_id, v FROM verts WHERE NOT EXISTS (
            SELECT 1 FROM edges e WHERE e.submission_id IS NOT DISTINCT FROM verts.submission_id AND e.src = verts.v)),
walk(submission_id, v, depth) AS (
  SELECT submission_id, v, 0 FROM sinks
  UNION
  SELECT e.submission_id, e.src, w.depth + 1 FROM edges e
  JOIN walk w ON e.submission_id IS NOT DISTINCT FROM w.submission_id AND e.dst = w.v
  WHERE w.depth < (SELECT count(*) FROM verts)
)
SELECT n.submission_id, n.v AS partner_name, CAST(min(w.depth) AS INTEGER) AS depth
FROM names n LEFT JOIN walk w ON w.submission_id IS NOT DISTINCT FROM n.submission_id AND w.v = n.v
GROUP BY 1, 2
