-- Product-site rows with unknown products or sites, sites no tier-1 partner owns, bad flags or activities.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
x AS (SELECT product_sites.*, f.submission_id FROM product_sites LEFT JOIN files f USING (file_id)),
pr AS (SELECT products.product_name, f.submission_id FROM products JOIN files f USING (file_id)),
si AS (SELECT sites.site_number, sites.partner_name, f.submission_id FROM sites JOIN files f USING (file_id)),
t1 AS (SELECT partners.partner_name, f.submission_id FROM partners JOIN files f USING (file_id)
       WHERE trim(tier_level, ' ') = '1')
SELECT submission_id, file_id, row_no, 'product_name_absent' AS rule FROM x
  WHERE product_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pr WHERE pr.submission_id = x.submission_id AND pr.product_name = x.product_name)
UNION ALL SELECT submission_id, file_id, row_no, 'site_number_absent' FROM x
  WHERE site_number IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM si WHERE si.submission_id = x.submission_id AND si.site_number = x.site_number)
UNION ALL SELECT submission_id, file_id, row_no, 'site_number_tier1' FROM x
  WHERE EXISTS (SELECT 1 FROM si WHERE si.submission_id = x.submission_id AND si.site_number = x.site_number)
    AND NOT EXISTS (SELECT 1 FROM si JOIN t1 ON t1.submission_id = si.submission_id AND t1.partner_name = si.partner_name
                    WHERE si.submission_id = x.submission_id AND si.site_number = x.site_number)
UNION ALL SELECT submission_id, file_id, row_no, 'alt_site_qualified_picklist' FROM x
  WHERE alt_site_qualified_y_n IS NOT NULL AND alt_site_qualified_y_n NOT IN ('Y', 'N')
UNION ALL SELECT submission_id, file_id, row_no, 'activity_picklist' FROM x
  WHERE activity IS NOT NULL AND activity NOT IN (SELECT value FROM picklists WHERE list_name = 'site_activity')
