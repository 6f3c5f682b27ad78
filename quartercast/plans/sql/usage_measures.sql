-- uses: scoped_quarters, fiscal_days
-- Quarterly usage with one row per measure. "whole" is what the measure's share is taken of.
SELECT account_id, region_3, fiscal_year, fiscal_quarter, planned_usage,
       unnest(['total', 'catalog', 'database', 'gateway', 'warehouse']) AS measure,
       unnest([actuals, catalog_amount, database_amount, gateway_amount, warehouse_amount])
         AS value,
       actuals * unnest([1, 0.8, 1, 1, 1]) AS whole
FROM scoped_quarters JOIN fiscal_days ON day = quarter_start
