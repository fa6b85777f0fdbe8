-- Site rows whose number names several sites, whose site has several numbers, or whose DUNS has several numbers.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
s AS (SELECT sites.*, f.submission_id,
        struct_pack(partner_name, street_address_1, street_address_2, city, state_province, postal_zip_code, country) AS ident
      FROM sites LEFT JOIN files f USING (file_id)),
c AS (
  SELECT s.*,
    count(DISTINCT ident) OVER (PARTITION BY submission_id, site_number) AS idents,
    count(DISTINCT site_number) OVER (PARTITION BY submission_id, partner_name, street_address_1, street_address_2,
                                      city, state_province, postal_zip_code, country) AS numbers,
    count(DISTINCT site_number) OVER (PARTITION BY submission_id, site_duns_number) AS duns_numbers
  FROM s
)
SELECT submission_id, file_id, row_no, 'same_site_number_for_diff_sites' AS rule FROM c
  WHERE site_number IS NOT NULL AND idents >= 2
UNION ALL SELECT submission_id, file_id, row_no, 'diff_site_number_for_same_site' FROM c WHERE numbers >= 2
UNION ALL SELECT submission_id, file_id, row_no, 'site_numbers_with_same_duns' FROM c
  WHERE site_duns_number IS NOT NULL AND duns_numbers >= 2
