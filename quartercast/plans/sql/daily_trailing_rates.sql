-- uses: current_usage
WITH pairs AS (
  SELECT own.account_id, own.usage_date, own.t7d AS supplied_t7d, own.t28d AS supplied_t28d,
         own.usage_date - other.usage_date AS age, other.amount
  FROM current_usage own JOIN current_usage other
    ON own.account_id = other.account_id AND own.usage_date - other.usage_date BETWEEN 0 AND 55
), sums AS (
  SELECT account_id, usage_date, supplied_t7d, supplied_t28d,
         coalesce(sum(amount) FILTER (age < 7), 0) AS week,
         coalesce(sum(amount) FILTER (age < 28), 0) AS four_weeks,
         coalesce(sum(amount) FILTER (age BETWEEN 7 AND 13), 0) AS week_before,
         coalesce(sum(amount) FILTER (age >= 28), 0) AS four_before,
         count(amount) FILTER (age < 7) AS t7d_days, count(amount) FILTER (age < 28) AS t28d_days
  FROM pairs GROUP BY ALL
)
SELECT account_id, usage_date, week / 7 AS t7d, four_weeks / 28 AS t28d,
       week_before / 7 AS t7d_prev, four_before / 28 AS t28d_prev,
       t7d_days::INT AS t7d_days, t28d_days::INT AS t28d_days, supplied_t7d, supplied_t28d,
       abs(supplied_t7d::DECIMAL(28, 2) * 7 - week) > 0.07 AS t7d_differs,
       abs(supplied_t28d::DECIMAL(28, 2) * 28 - four_weeks) > 0.28 AS t28d_differs
FROM sums
