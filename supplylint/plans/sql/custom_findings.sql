-- Findings of the example rules over all ten sheets.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
parents AS (
  SELECT 'sourcing' AS parent, submission_id, part_number AS value FROM sourcing LEFT JOIN files USING (file_id)
  UNION SELECT 'sites', submission_id, site_number FROM sites LEFT JOIN files USING (file_id)
  UNION SELECT 'partners', submission_id, partner_name FROM partners LEFT JOIN files USING (file_id)
),
lookups AS (
  SELECT 'bom' AS sheet, file_id, row_no, 'bom_part_sourced' AS rule, 'sourcing' AS parent, part_number AS value FROM bom
  UNION ALL SELECT 'product_sites', file_id, row_no, 'product_site_listed', 'sites', site_number FROM product_sites
  UNION ALL SELECT 'part_sites', file_id, row_no, 'part_site_partner_listed', 'partners', partner_name FROM part_sites
),
found AS (
  SELECT 'bom' AS sheet, file_id, row_no, 'bom_product_required' AS rule, 'error' AS severity FROM bom WHERE product_name IS NULL
  UNION ALL SELECT 'site_links', file_id, row_no, 'site_link_to_self', 'error' FROM site_links WHERE from_site_number = to_site_number
  UNION ALL SELECT 'contacts', file_id, row_no, 'contact_email_has_plus', 'warning' FROM contacts WHERE contains(contact_email_address, '+')
  UNION ALL SELECT 'execution', file_id, row_no, 'execution_part_required', 'error' FROM execution WHERE part_number IS NULL
  UNION ALL SELECT 'execution', file_id, row_no, 'procurement_method_known', 'warning' FROM execution
    WHERE type_of_procurement_method NOT IN ('Buy', 'Make', 'Consignment', 'VMI', 'Kanban')
  UNION ALL SELECT 'sites', file_id, row_no, 'site_number_alphanumeric', 'error' FROM sites WHERE NOT regexp_full_match(site_number, '[A-Za-z0-9]+')
  UNION ALL SELECT 'partners', file_id, row_no, 'partner_email_required', 'error' FROM partners WHERE partner_contact_email IS NULL
  UNION ALL SELECT 'products', file_id, row_no, 'product_description_required', 'warning' FROM products WHERE product_description IS NULL
)
SELECT submission_id, sheet, file_id, row_no, rule, severity FROM found LEFT JOIN files USING (file_id)
UNION ALL
SELECT f.submission_id, l.sheet, l.file_id, l.row_no, l.rule, 'error'
FROM lookups l LEFT JOIN files f USING (file_id)
WHERE l.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent = l.parent AND p.submission_id = f.submission_id AND p.value = l.value)
