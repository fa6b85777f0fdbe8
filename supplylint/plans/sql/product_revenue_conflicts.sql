-- Product rows whose product appears with two or more different revenue texts for a quarter.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
p AS (SELECT products.*, f.submission_id FROM products LEFT JOIN files f USING (file_id)),
c AS (
  SELECT p.*,
    count(DISTINCT revenue_q1) OVER (PARTITION BY submission_id, product_name) AS q1,
    count(DISTINCT revenue_q2) OVER (PARTITION BY submission_id, product_name) AS q2,
    count(DISTINCT revenue_q3) OVER (PARTITION BY submission_id, product_name) AS q3,
    count(DISTINCT revenue_q4) OVER (PARTITION BY submission_id, product_name) AS q4
  FROM p
)
SELECT submission_id, file_id, row_no, 'revenue_q1_multiple' AS rule FROM c WHERE product_name IS NOT NULL AND q1 >= 2
UNION ALL SELECT submission_id, file_id, row_no, 'revenue_q2_multiple' FROM c WHERE product_name IS NOT NULL AND q2 >= 2
UNION ALL SELECT submission_id, file_id, row_no, 'revenue_q3_multiple' FROM c WHERE product_name IS NOT NULL AND q3 >= 2
UNION ALL SELECT submission_id, file_id, row_no, 'revenue_q4_multiple' FROM c WHERE product_name IS NOT NULL AND q4 >= 2
