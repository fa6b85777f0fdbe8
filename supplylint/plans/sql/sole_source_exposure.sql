-- Per product of the bills of materials: distinct parts, sole-sourced parts, first-row revenue.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
b AS (SELECT DISTINCT f.submission_id, bom.product_name, bom.part_number FROM bom JOIN files f USING (file_id)
      WHERE bom.product_name IS NOT NULL),
pp AS (SELECT f.submission_id, s.part_number, count(DISTINCT s.partner_name) AS partners
       FROM sourcing s JOIN files f USING (file_id)
       WHERE s.part_number IS NOT NULL AND s.partner_name IS NOT NULL GROUP BY 1, 2),
parts AS (
  SELECT b.submission_id, b.product_name, count(b.part_number) AS parts,
         count(*) FILTER (WHERE pp.partners = 1) AS sole_source_parts
  FROM b LEFT JOIN pp ON pp.submission_id = b.submission_id AND pp.part_number = b.part_number
  GROUP BY 1, 2
),
firsts AS (
  SELECT * FROM (
    SELECT f.submission_id, p.product_name, p.revenue_q1, p.revenue_q2, p.revenue_q3, p.revenue_q4,
      row_number() OVER (PARTITION BY f.submission_id, p.product_name ORDER BY f.part_no, p.row_no, p.file_id) AS r
    FROM products p JOIN files f USING (file_id) WHERE p.product_name IS NOT NULL) WHERE r = 1
),
amounts AS (
  SELECT submission_id, product_name, list_value(revenue_q1, revenue_q2, revenue_q3, revenue_q4) AS qs FROM firsts
),
rev AS (
  SELECT submission_id, product_name,
    CAST(COALESCE(sum(CASE WHEN regexp_full_match(trim(replace(replace(q, '$', ''), ',', ''), ' '), '[+-]?[0-9]+(\.[0-9]+)?')
      THEN TRY_CAST(trim(replace(replace(q, '$', ''), ',', ''), ' ') AS DECIMAL(38, 6)) END), 0) AS DECIMAL(38, 6)) AS revenue
  FROM (SELECT submission_id, product_name, unnest(qs) AS q FROM amounts) GROUP BY 1, 2
)
SELECT parts.submission_id, parts.product_name, parts.parts, parts.sole_source_parts, rev.revenue
FROM parts LEFT JOIN rev USING (submission_id, product_name)
