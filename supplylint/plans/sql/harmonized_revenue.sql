-- Every products row with the revenue texts of its product's first row (own values without a name).
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
p AS (SELECT products.*, f.submission_id, f.part_no FROM products LEFT JOIN files f USING (file_id))
SELECT file_id, row_no,
  CASE WHEN product_name IS NULL THEN revenue_q1 ELSE first_value(revenue_q1) OVER w END,
  CASE WHEN product_name IS NULL THEN revenue_q2 ELSE first_value(revenue_q2) OVER w END,
  CASE WHEN product_name IS NULL THEN revenue_q3 ELSE first_value(revenue_q3) OVER w END,
  CASE WHEN product_name IS NULL THEN revenue_q4 ELSE first_value(revenue_q4) OVER w END
FROM p
WINDOW w AS (PARTITION BY submission_id, product_name ORDER BY part_no, row_no, file_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
