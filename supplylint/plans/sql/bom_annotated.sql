-- Every bom row with its fired error and warning rule keys joined in rule order.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
b AS (
  SELECT bom.*, f.submission_id, f.part_no FROM bom LEFT JOIN files f USING (file_id)
),
prod AS (SELECT DISTINCT f.submission_id, p.product_name FROM products p JOIN files f USING (file_id)),
src AS (SELECT DISTINCT f.submission_id, s.part_number FROM sourcing s JOIN files f USING (file_id)),
prod_sub AS (SELECT DISTINCT f.submission_id FROM products p JOIN files f USING (file_id)),
src_sub AS (SELECT DISTINCT f.submission_id FROM sourcing s JOIN files f USING (file_id)),
ranked AS (
  SELECT b.*,
    CASE WHEN product_name IS NOT NULL AND part_number IS NOT NULL THEN
      row_number() OVER (PARTITION BY submission_id, product_name, part_number ORDER BY part_no, row_no, file_id)
    END AS dup_rank
  FROM b
),
flags AS (
  SELECT r.submission_id, r.file_id, r.row_no,
    r.product_name IS NULL AS product_name_blank,
    r.part_number IS NULL AS customer_part_blank,
    (r.submission_id NOT IN (SELECT submission_id FROM prod_sub))
      OR (r.product_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM prod p WHERE p.submission_id = r.submission_id AND p.product_name = r.product_name)) AS product_name_invalid,
    (r.submission_id NOT IN (SELECT submission_id FROM src_sub))
      OR (r.part_number IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM src s WHERE s.submission_id = r.submission_id AND s.part_number = r.part_number)) AS customer_part_absent,
    COALESCE(r.dup_rank > 1, FALSE) AS duplicate_bom_tab
  FROM ranked r
)
SELECT submission_id, file_id, row_no,
  concat_ws(' || ', CASE WHEN product_name_blank THEN 'product_name_blank' END,
                    CASE WHEN customer_part_blank THEN 'customer_part_blank' END) AS errors,
  concat_ws(' || ', CASE WHEN product_name_invalid THEN 'product_name_invalid' END,
                    CASE WHEN customer_part_absent THEN 'customer_part_absent' END,
                    CASE WHEN duplicate_bom_tab THEN 'duplicate_bom_tab' END) AS warnings
FROM flags
