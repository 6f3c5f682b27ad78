-- uses: current_usage
WITH fridays AS (
  SELECT account_id, week_end::DATE AS week_end
  FROM (SELECT account_id,
               unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY)) AS week_end
        FROM current_usage GROUP BY account_id)
  WHERE isodow(week_end) = 5
), weeks AS (
  SELECT account_id, week_end,
         coalesce(sum(amount) FILTER (week_end - usage_date BETWEEN 0 AND 6), 0) AS own,
         sum(amount) FILTER (week_end - usage_date BETWEEN 7 AND 34) AS earlier
  FROM fridays JOIN current_usage USING (account_id) GROUP BY ALL
)
SELECT account_id, week_end, own / 7 AS week_rate, earlier / 28 AS prior_rate,
       1 - week_rate / prior_rate AS drop_ratio
FROM weeks WHERE earlier > 0 AND own * 8 < earlier
