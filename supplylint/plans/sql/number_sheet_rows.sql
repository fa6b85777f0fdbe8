-- Every sheet row with its 1-based position in its submission and sheet.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
r AS (
  SELECT 'partners' AS sheet, file_id, row_no FROM partners UNION ALL SELECT 'sourcing', file_id, row_no FROM sourcing
  UNION ALL SELECT 'bom', file_id, row_no FROM bom UNION ALL SELECT 'products', file_id, row_no FROM products
  UNION ALL SELECT 'execution', file_id, row_no FROM execution UNION ALL SELECT 'sites', file_id, row_no FROM sites
  UNION ALL SELECT 'product_sites', file_id, row_no FROM product_sites UNION ALL SELECT 'part_sites', file_id, row_no FROM part_sites
  UNION ALL SELECT 'contacts', file_id, row_no FROM contacts UNION ALL SELECT 'site_links', file_id, row_no FROM site_links
)
SELECT r.sheet, f.submission_id, r.file_id, r.row_no,
  row_number() OVER (PARTITION BY f.submission_id, r.sheet ORDER BY f.part_no, r.row_no, r.file_id) AS row_id
FROM r LEFT JOIN files f USING (file_id)
