-- uses: seller_roster
SELECT user_id, fiscal_year, fiscal_quarter, max(target) AS target
FROM quotas
WHERE grain = 'seller' AND target_type = 'usage' AND business_unit = 'BU1' AND region_1 = 'WEST'
  AND snapshot_date = (SELECT max(snapshot_date) FROM quotas WHERE grain = 'seller')
  AND email IN (SELECT email FROM seller_roster)
  AND user_id IS NOT NULL AND fiscal_year IS NOT NULL AND fiscal_quarter IS NOT NULL
GROUP BY ALL
