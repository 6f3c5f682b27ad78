-- uses: current_accounts
SELECT account_id, territory.name AS territory_name, territory.business_unit, territory.region_1,
       territory.region_2, territory.region_3
FROM current_accounts
WHERE territory.business_unit = 'BU1' AND territory.region_1 = 'WEST'
