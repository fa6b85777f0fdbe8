-- Each landed tab that carries a sheet, with its part number, alias flag and resolved headers.
WITH tabs(tab, sheet) AS (VALUES ('1. Partners', 'partners'), ('1. Suppliers', 'partners'),
  ('2. Part sourcing', 'sourcing'), ('3. BOM and Alt Parts', 'bom'), ('3. BOM', 'bom'), ('4. Product', 'products'),
  ('5. Executional Details', 'execution'), ('6. Site List', 'sites'), ('7. Product - Site Map', 'product_sites'),
  ('8. Part - Site Map', 'part_sites'), ('9. Customer Contact Information', 'contacts'),
  ('11. Site to Site Mapping', 'site_links')),
files AS (
  SELECT DISTINCT ON (file_id) file_id, submission_id, headers,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([1-9][0-9]*)\)$', 1), '') AS INTEGER), 1) AS part_no,
    regexp_replace(source_sheet, '\([1-9][0-9]*\)$', '') AS tab
  FROM landed_files
)
SELECT f.file_id, f.submission_id, t.sheet, CAST(f.part_no AS INTEGER) AS part_no,
  f.tab IN ('1. Suppliers', '3. BOM') AS alias,
  CASE WHEN f.tab = '1. Suppliers'
       THEN list_transform(f.headers, lambda h: replace(CASE WHEN h = 'Supplier Category' THEN 'Category' ELSE h END, 'Supplier', 'Partner'))
       ELSE f.headers END AS resolved_headers
FROM files f JOIN tabs t USING (tab)
