-- Partner rows whose named parent is not listed one tier up, with the parent's listed tiers.
WITH files AS (SELECT DISTINCT file_id, submission_id FROM landed_files),
p AS (SELECT partners.*, f.submission_id,
        CASE WHEN regexp_full_match(trim(tier_level, ' '), '[0-9]+') THEN TRY_CAST(trim(tier_level, ' ') AS INTEGER) END AS tier
      FROM partners LEFT JOIN files f USING (file_id)),
tiers AS (SELECT submission_id, partner_name, list_sort(list_distinct(list(tier))) AS parent_tiers
          FROM p WHERE partner_name IS NOT NULL GROUP BY 1, 2)
SELECT p.submission_id, p.file_id, p.row_no, 'higher_tier_partner_invalid_tier' AS rule,
       COALESCE(t.parent_tiers, []) AS parent_tiers
FROM p LEFT JOIN tiers t ON t.submission_id = p.submission_id AND t.partner_name = p.higher_tier_partner
WHERE p.tier >= 2 AND p.higher_tier_partner IS NOT NULL
  AND NOT list_contains(COALESCE(t.parent_tiers, []), p.tier - 1)
