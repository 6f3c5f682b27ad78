SELECT account_id, parent_account, chain, business_unit, region_1, region_2, usage_date,
       fiscal_year, quarter_label, t7d, t28d, COLUMNS('^(database|gateway|warehouse)_')
FROM usage_daily WHERE business_unit = 'BU1' AND region_1 = 'WEST'
