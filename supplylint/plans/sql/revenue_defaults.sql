-- Products with a missing first-quarter revenue defaulted to the text 1.
SELECT file_id, row_no, COALESCE(revenue_q1, '1') AS revenue_q1, revenue_q2, revenue_q3, revenue_q4,
       revenue_q1 IS NULL AS defaulted
FROM products
