-- Rows of each of the ten sheets per submission, zero where it has none.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
subs AS (SELECT DISTINCT submission_id FROM files),
names(sheet) AS (VALUES ('partners'), ('sourcing'), ('bom'), ('products'), ('execution'), ('sites'),
                        ('product_sites'), ('part_sites'), ('contacts'), ('site_links')),
r AS (
  SELECT 'partners' AS sheet, file_id FROM partners UNION ALL SELECT 'sourcing', file_id FROM sourcing
  UNION ALL SELECT 'bom', file_id FROM bom UNION ALL SELECT 'products', file_id FROM products
  UNION ALL SELECT 'execution', file_id FROM execution UNION ALL SELECT 'sites', file_id FROM sites
  UNION ALL SELECT 'product_sites', file_id FROM product_sites UNION ALL SELECT 'part_sites', file_id FROM part_sites
  UNION ALL SELECT 'contacts', file_id FROM contacts UNION ALL SELECT 'site_links', file_id FROM site_links
),
counts AS (SELECT f.submission_id, r.sheet, count(*) AS n FROM r JOIN files f USING (file_id) GROUP BY 1, 2)
SELECT s.submission_id, n.sheet, COALESCE(c.n, 0) AS rows, COALESCE(c.n, 0) = 0 AS is_empty
FROM subs s CROSS JOIN names n LEFT JOIN counts c ON c.submission_id = s.submission_id AND c.sheet = n.sheet
