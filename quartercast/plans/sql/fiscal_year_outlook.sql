-- uses: scoped_quarters, current_accounts, current_usage
WITH planned AS (
  SELECT account_id, max(region_3) AS region_3,
         sum(planned_usage) FILTER (quarter_start >= DATE '2026-02-01') AS plan
  FROM scoped_quarters WHERE quarter_start BETWEEN DATE '2025-02-01' AND DATE '2027-01-31'
  GROUP BY ALL
), months AS (
  SELECT *, year(month + INTERVAL 11 MONTH) AS fiscal_year
  FROM (SELECT account_id, date_trunc('month', usage_date) AS month, sum(amount) AS used
        FROM current_usage GROUP BY ALL)
  FULL JOIN (SELECT account_id, date_trunc('month', month_start) AS month, sum(own_call) AS called
             FROM (FROM submissions WHERE grain = 'account'
                   QUALIFY snapshot_date = max(snapshot_date) OVER ())
             GROUP BY ALL) USING (account_id, month)
), years AS (
  SELECT account_id, sum(coalesce(called, used)) FILTER (fiscal_year = 2027) AS expected,
         sum(used) FILTER (fiscal_year = 2027) AS used_now,
         sum(used) FILTER (fiscal_year = 2026) AS used_before
  FROM months GROUP BY ALL
)
SELECT planned.region_3, owner_name, sum(plan) AS target, sum(expected) AS forecast,
       sum(used_now) AS current_value, sum(used_before) AS prior_value,
       forecast / nullif(target, 0) AS attainment,
       (forecast - prior_value) / nullif(prior_value, 0) AS forecast_growth
FROM planned LEFT JOIN years USING (account_id) LEFT JOIN current_accounts USING (account_id)
GROUP BY planned.region_3, owner_name
