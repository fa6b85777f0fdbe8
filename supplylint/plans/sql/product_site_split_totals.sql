-- Product-site rows of products whose per-site first revenue splits do not total exactly 100.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
p AS (SELECT product_sites.*, f.submission_id, f.part_no FROM product_sites LEFT JOIN files f USING (file_id)),
firsts AS (
  SELECT * FROM (
    SELECT submission_id, product_name, site_number, revenue_split,
      row_number() OVER (PARTITION BY submission_id, product_name, site_number ORDER BY part_no, row_no, file_id) AS r
    FROM p WHERE product_name IS NOT NULL AND site_number IS NOT NULL) WHERE r = 1
),
t AS (
  SELECT submission_id, product_name, sum(TRY_CAST(trim(revenue_split, ' ') AS DECIMAL(38, 18))) AS total
  FROM firsts WHERE regexp_full_match(trim(revenue_split, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
  GROUP BY 1, 2
)
SELECT p.submission_id, p.file_id, p.row_no, 'splitsum_invalid' AS rule
FROM p JOIN t ON t.submission_id IS NOT DISTINCT FROM p.submission_id AND t.product_name = p.product_name
WHERE t.total <> 100
