-- Product rows repeating an earlier row's name and six hierarchy levels.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
p AS (SELECT products.*, f.submission_id, f.part_no FROM products LEFT JOIN files f USING (file_id))
SELECT submission_id, file_id, row_no, 'duplicate_product_tab' AS rule FROM (
  SELECT p.*, row_number() OVER (PARTITION BY submission_id, product_name, product_hierarchy_level_1,
      product_hierarchy_level_2, product_hierarchy_level_3, product_hierarchy_level_4,
      product_hierarchy_level_5, product_hierarchy_level_6 ORDER BY part_no, row_no, file_id) AS r FROM p)
WHERE r > 1
