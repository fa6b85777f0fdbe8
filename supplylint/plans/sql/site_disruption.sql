-- Per site: its partner parts, the customer parts and products that need them, and their revenue.
WITH files AS (
  SELECT DISTINCT file_id, submission_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(source_sheet, '\(([0-9]+)\)$', 1), '') AS INTEGER), 1) AS part_no
  FROM landed_files
),
sites AS (SELECT submission_id AS s, site_number AS site, partner_name AS n, partner_part_number AS pp
          FROM part_sites JOIN files USING (file_id) WHERE site_number IS NOT NULL),
src AS (SELECT submission_id AS s, partner_name AS n, partner_part_number AS pp, part_number AS part
        FROM sourcing JOIN files USING (file_id)),
uses AS (SELECT submission_id AS s, part_number AS part, product_name AS product
         FROM bom JOIN files USING (file_id) WHERE product_name IS NOT NULL),
firsts AS (
  SELECT submission_id AS s, product_name AS product, list_value(revenue_q1, revenue_q2, revenue_q3, revenue_q4) AS qs
  FROM products JOIN files USING (file_id) WHERE product_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY submission_id, product_name ORDER BY part_no, row_no, file_id) = 1
),
cells AS (SELECT s, product, trim(replace(replace(unnest(qs), '$', ''), ',', ''), ' ') AS q FROM firsts),
revenue AS (
  SELECT s, product, sum(CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(q AS DECIMAL(38, 6)) END) AS r
  FROM cells GROUP BY 1, 2
),
reached AS (SELECT DISTINCT sites.s, site, product FROM sites JOIN src USING (s, n, pp) JOIN uses USING (s, part))
SELECT a.s AS submission_id, a.site AS site_number,
  (SELECT count(DISTINCT (n, pp)) FROM sites x WHERE x.s = a.s AND x.site = a.site AND n IS NOT NULL AND pp IS NOT NULL) AS partner_parts,
  (SELECT count(DISTINCT part) FROM sites x JOIN src USING (s, n, pp) WHERE x.s = a.s AND x.site = a.site) AS parts,
  (SELECT count(*) FROM reached x WHERE x.s = a.s AND x.site = a.site) AS products,
  CAST(COALESCE((SELECT sum(r) FROM reached x JOIN revenue USING (s, product) WHERE x.s = a.s AND x.site = a.site), 0) AS DECIMAL(38, 6)) AS revenue
FROM (SELECT DISTINCT s, site FROM sites) a
