-- uses: current_usage
WITH months AS (
  SELECT month_start::DATE AS month_start
  FROM (SELECT max(usage_date) AS cutoff,
               unnest(generate_series(date_trunc('month', min(usage_date)), max(usage_date),
                                      INTERVAL 1 MONTH)) AS month_start
        FROM usage_daily)
  WHERE last_day(month_start) <= cutoff
), used AS (
  SELECT account_id, date_trunc('month', usage_date)::DATE AS month_start, sum(amount) AS amount
  FROM current_usage GROUP BY ALL HAVING sum(amount) > 0
), grid AS (
  SELECT cohort_month, month_start, coalesce(amount, 0) AS own,
         lag(coalesce(amount, 0)) OVER (PARTITION BY account_id ORDER BY month_start) AS earlier
  FROM (SELECT * FROM (SELECT account_id, min(month_start) AS cohort_month FROM used GROUP BY ALL)
        JOIN months ON month_start >= cohort_month)
  LEFT JOIN used USING (account_id, month_start)
)
SELECT cohort_month, month_start, count(*) AS cohort_size,
       count(*) FILTER (own > 0) AS active_accounts, sum(own) AS amount,
       sum(own) / first(sum(own)) OVER (PARTITION BY cohort_month ORDER BY month_start)
         AS net_retention,
       coalesce(sum(own) FILTER (earlier IS NULL), 0) AS new_amount,
       coalesce(sum(own) FILTER (earlier = 0), 0) AS returned,
       coalesce(sum(own - earlier) FILTER (own > earlier AND earlier > 0), 0) AS expansion,
       coalesce(sum(own - earlier) FILTER (own < earlier AND own > 0), 0) AS contraction,
       coalesce(sum(-earlier) FILTER (own = 0), 0) AS churned
FROM grid GROUP BY cohort_month, month_start
