-- uses: scoped_usage
WITH weeks AS (
  SELECT chain, region_2, parent_account, fiscal_year,
         replace(replace(quarter_label, '''', ''), ' ', '-') AS fq, usage_date,
         usage_date = cutoff AS is_latest, sum(COLUMNS('^(t7d|t28d|database|gateway|warehouse)'))
  FROM scoped_usage, (SELECT max(usage_date) AS cutoff FROM usage_daily)
  WHERE t7d > 0 AND fiscal_year >= 2026 AND (dayname(usage_date) = 'Friday' OR usage_date = cutoff)
  GROUP BY ALL
), shares AS (
  -- Each share is [part, whole, steps per cent], rounded in whole numbers.
  SELECT *, list_transform(
    [[database_t7d, t7d, 10000], [database_t28d, t28d, 10000], [gateway_t7d, t7d, 10000],
     [gateway_t28d, t28d, 10000], [warehouse_t7d, t7d, 100], [warehouse_t28d, t28d, 100]],
    lambda x: sign(x[1]) * sign(x[2])
      * ((abs(x[1] * x[3] * 20000) + abs(x[2] * 100))::HUGEINT
         // nullif(abs(x[2] * 200)::HUGEINT, 0))::DOUBLE / x[3]) AS pct
  FROM weeks
)
SELECT * EXCLUDE (pct),
       database_t28d_sum > 5000 AND database_t28d_sum_prev > 5000 AS database_activated,
       gateway_t28d_sum > 5000 AND gateway_t28d_sum_prev > 5000 AS gateway_activated,
       pct[1] AS database_t7d_pct, pct[2] AS database_t28d_pct,
       pct[3] AS gateway_t7d_pct, pct[4] AS gateway_t28d_pct,
       pct[5] AS warehouse_t7d_pct, pct[6] AS warehouse_t28d_pct
FROM shares
