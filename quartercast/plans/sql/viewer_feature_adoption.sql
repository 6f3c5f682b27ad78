-- uses: name_parents, feature_landmarks
WITH parents AS (
  SELECT parent_account,
         bool_or(business_unit = 'BU1' AND region_1 = 'WEST' AND region_2 = 'WEST-A') AS is_regional
  FROM usage_daily
  WHERE usage_date >= DATE '2025-02-01'
    AND regexp_matches(chain, '(^|,) *ena\.vorlith@example\.com *(,|$)')
  GROUP BY ALL
), days AS (
  SELECT parent_account, usage_date, sum(COLUMNS('^assistant_(users_.*)'))::BIGINT AS "\1",
         sum(COLUMNS('^assistant_(spend_.*)')) FILTER (is_regional) AS "\1"
  FROM feature_daily JOIN name_parents USING (account_name) JOIN parents USING (parent_account)
  WHERE usage_date >= DATE '2025-02-01' GROUP BY ALL
), starts AS (
  SELECT parent_account, users_t28d AS users_start
  FROM days JOIN feature_landmarks ON usage_date = first_day
)
SELECT usage_date, parent_account,
       strftime(usage_date + INTERVAL 11 MONTH, 'FY%y-Q') || quarter(usage_date + INTERVAL 11 MONTH)
         AS fq,
       usage_date = max(usage_date) OVER () AS is_latest,
       users_t7d, users_t28d, users_start, users_t28d - users_start AS users_gain,
       spend_t1d, spend_t7d,
       lag(spend_t7d, 7) OVER (PARTITION BY parent_account ORDER BY usage_date) AS spend_t7d_prev,
       spend_t28d, spend_t28d_lag28
FROM days LEFT JOIN starts USING (parent_account)
QUALIFY is_latest OR dayname(usage_date) = 'Friday'
ORDER BY usage_date, parent_account
