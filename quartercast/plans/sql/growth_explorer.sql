-- uses: scoped_quarters, current_accounts, fiscal_days
-- Quarters are numbered from FY25-Q1, which is 0.
WITH measured AS (
  SELECT scoped_quarters.region_3, size_band, 4 * (fiscal_year - 2025) + fiscal_quarter - 1 AS own,
         unnest(['total', 'plan', 'catalog', 'database', 'gateway', 'warehouse']) AS measure,
         unnest([actuals, planned_usage, catalog_amount, database_amount, gateway_amount,
                 warehouse_amount]) AS value,
         actuals * unnest([1, 1, 0.8, 1, 1, 1]) AS whole
  FROM scoped_quarters JOIN fiscal_days ON day = quarter_start
  LEFT JOIN current_accounts USING (account_id)
), compared AS (
  SELECT 'FY' || (25 + shown // 4) || '-Q' || (shown % 4 + 1) AS fq, comparison, shown,
         if(comparison = 'year_to_date', shown - shown % 4, shown) AS since,
         if(comparison = 'quarter', 1, 4) AS back
  FROM range(4, 9) AS quarters(shown), unnest(['quarter', 'year', 'year_to_date']) AS kinds(comparison)
)
SELECT region_3, size_band, measure, fq, comparison,
       sum(value) FILTER (own BETWEEN since AND shown) AS current_value,
       sum(value) FILTER (own + back BETWEEN since AND shown) AS prior_value,
       current_value - prior_value AS increment, increment / nullif(prior_value, 0) AS growth,
       current_value / nullif(sum(whole) FILTER (own BETWEEN since AND shown), 0) AS share
FROM measured, compared
WHERE own BETWEEN 0 AND 8
GROUP BY region_3, size_band, measure, fq, comparison
