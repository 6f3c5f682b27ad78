-- uses: name_parents, feature_landmarks, scoped_usage, fiscal_months
WITH both_features AS (
  SELECT account_name, usage_date, COLUMNS('^assistant_(.*)') AS "\1" FROM feature_daily
  UNION ALL BY NAME
  SELECT account_name, usage_date, COLUMNS('^dashboard_(.*)') AS "\1" FROM feature_daily
), days AS (
  SELECT parent_account, usage_date, coalesce(sum(COLUMNS('^(users_.*)')), 0)::BIGINT AS "\1",
         (coalesce(sum(COLUMNS('^spend_(.*)')), 0) * 100)::BIGINT AS "cents_\1"
  FROM both_features JOIN name_parents USING (account_name) GROUP BY ALL
), starts AS (
  SELECT parent_account, users_t28d AS at_start
  FROM days JOIN feature_landmarks ON usage_date = first_day
)
SELECT parent_account, chain, region_2, usage_date, fq, usage_date = last_day AS is_latest,
       users_t7d, users_t28d, coalesce(at_start, 0) AS users_start,
       users_t28d - users_start AS users_gain, cents_t1d / 100 AS spend_t1d,
       round(cents_t7d / 7) / 100 AS spend_t7d, round(cents_t7d_lag28 / 7) / 100 AS spend_t7d_lag28,
       round(cents_t28d / 28) / 100 AS spend_t28d,
       round(cents_t28d_lag28 / 28) / 100 AS spend_t28d_lag28
FROM days
JOIN (SELECT DISTINCT parent_account, chain, region_2
      FROM scoped_usage WHERE usage_date >= DATE '2025-02-01') USING (parent_account)
LEFT JOIN starts USING (parent_account)
JOIN fiscal_months ON usage_date BETWEEN month_start AND month_end
JOIN feature_landmarks ON dayname(usage_date) = 'Friday' OR usage_date = last_day
