-- Per product of the product-site map: distinct sites and the longest numeric recovery time.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files)
SELECT f.submission_id, p.product_name, count(DISTINCT p.site_number) AS sites,
  CAST(max(CASE WHEN regexp_full_match(trim(p.recovery_time, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN CAST(trim(p.recovery_time, ' ') AS DECIMAL(38, 6)) END) AS DECIMAL(38, 6)) AS max_recovery_weeks
FROM product_sites p JOIN files f USING (file_id)
WHERE p.product_name IS NOT NULL
GROUP BY 1, 2
