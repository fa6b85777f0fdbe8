-- Required sheets with no landed tab, per submission.
WITH tabs(tab, sheet) AS (VALUES ('1. Partners', 'partners'), ('1. Suppliers', 'partners'),
  ('2. Part sourcing', 'sourcing'), ('3. BOM and Alt Parts', 'bom'), ('3. BOM', 'bom'), ('4. Product', 'products'),
  ('5. Executional Details', 'execution'), ('6. Site List', 'sites'), ('7. Product - Site Map', 'product_sites'),
  ('8. Part - Site Map', 'part_sites'), ('9. Customer Contact Information', 'contacts'),
  ('11. Site to Site Mapping', 'site_links')),
files AS (SELECT DISTINCT submission_id, regexp_replace(source_sheet, '\([1-9][0-9]*\)$', '') AS tab FROM landed_files),
present AS (SELECT DISTINCT f.submission_id, t.sheet FROM files f JOIN tabs t USING (tab))
SELECT s.submission_id, t.sheet
FROM (SELECT DISTINCT submission_id FROM landed_files) s CROSS JOIN (SELECT DISTINCT sheet FROM tabs) t
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.submission_id = s.submission_id AND p.sheet = t.sheet)
