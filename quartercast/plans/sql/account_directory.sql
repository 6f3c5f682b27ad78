-- uses: current_accounts
SELECT account_id, account_name, parent_account, owner_id, owner_name, is_interim, chain,
       business_unit, region_1, region_2, region_3
FROM current_accounts WHERE business_unit = 'BU1' AND region_1 = 'WEST'
