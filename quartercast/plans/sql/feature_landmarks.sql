-- The latest day with feature data, and the first such day in its fiscal year.
SELECT min(usage_date) AS first_day, max(usage_date) AS last_day
FROM feature_daily
WHERE year(usage_date - INTERVAL 1 MONTH)
  = (SELECT year(max(usage_date) - INTERVAL 1 MONTH) FROM feature_daily)
