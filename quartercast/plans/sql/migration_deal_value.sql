SELECT chain, region_2, parent_account, live_fiscal_year,
       replace(replace(live_quarter, '''', ''), ' ', '-') AS fq,
       sum(quarterly_amount) AS total_amount,
       sum(if(is_migration, quarterly_amount, 0)) AS migration_amount,
       sum(quarterly_weighted) AS total_weighted,
       sum(if(is_migration, quarterly_weighted, 0)) AS migration_weighted
FROM deals
WHERE business_unit = 'BU1' AND region_1 = 'WEST' AND is_incremental AND stage <= 6
  AND live_fiscal_year >= 2026
GROUP BY ALL
