-- Rows of four sheets whose required column is null.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
found AS (
  SELECT 'partner' AS view, 'partner_name' AS "column", file_id, row_no FROM partners WHERE partner_name IS NULL
  UNION ALL SELECT 'product', 'product_hierarchy_level_1', file_id, row_no FROM products WHERE product_hierarchy_level_1 IS NULL
  UNION ALL SELECT 'site', 'site_number', file_id, row_no FROM sites WHERE site_number IS NULL
  UNION ALL SELECT 'bom', 'product_name', file_id, row_no FROM bom WHERE product_name IS NULL
)
SELECT submission_id, view, "column", file_id, row_no FROM found LEFT JOIN files USING (file_id)
