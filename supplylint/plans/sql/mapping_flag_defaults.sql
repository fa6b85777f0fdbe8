-- Sourcing rows with the mapping flag set to false where a partner part is given without a part.
SELECT file_id, row_no,
  CASE WHEN partner_name IS NOT NULL AND partner_part_number IS NOT NULL AND part_number IS NULL
       THEN 'false' ELSE supply_chain_mapping_required END AS supply_chain_mapping_required,
  partner_name IS NOT NULL AND partner_part_number IS NOT NULL AND part_number IS NULL AS defaulted
FROM sourcing
