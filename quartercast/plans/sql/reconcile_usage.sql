-- uses: quarter_status, current_usage
WITH begun AS (
  SELECT fq, quarter_start, quarter_end, least(quarter_end, cutoff) AS last_day
  FROM quarter_status WHERE quarter_start <= cutoff
), daily AS (
  SELECT account_id, fq, bool_or(usage_date BETWEEN quarter_start AND quarter_end) AS is_daily,
         sum(amount) FILTER (usage_date BETWEEN quarter_start AND quarter_end) AS total,
         sum(amount) FILTER (last_day - usage_date BETWEEN 0 AND 6) AS week,
         sum(amount) FILTER (last_day - usage_date BETWEEN 0 AND 27) AS weeks,
         sum(amount) FILTER (last_day - usage_date BETWEEN 7 AND 13) AS week_before,
         sum(amount) FILTER (last_day - usage_date BETWEEN 28 AND 55) AS weeks_before
  FROM current_usage, begun GROUP BY ALL
), booked AS (
  SELECT account_id, fq, true AS is_booked, sum(COLUMNS('^(actuals|t7d.*|t28d.*)$')) AS "booked_\1"
  FROM usage_quarterly JOIN begun USING (quarter_start) GROUP BY ALL
)
SELECT account_id, fq, if(is_daily, if(is_booked, 'both', 'daily'), 'booked') AS found_in,
       coalesce(total, 0) AS actuals, coalesce(week, 0) / 7 AS t7d, coalesce(weeks, 0) / 28 AS t28d,
       coalesce(week_before, 0) / 7 AS t7d_prev, coalesce(weeks_before, 0) / 28 AS t28d_prev,
       COLUMNS('^booked_'), booked_actuals - coalesce(total, 0) AS gap_actuals,
       (7 * booked_t7d - coalesce(week, 0)) / 7 AS gap_t7d,
       (28 * booked_t28d - coalesce(weeks, 0)) / 28 AS gap_t28d,
       (7 * booked_t7d_prev - coalesce(week_before, 0)) / 7 AS gap_t7d_prev,
       (28 * booked_t28d_prev - coalesce(weeks_before, 0)) / 28 AS gap_t28d_prev
FROM daily FULL JOIN booked USING (account_id, fq)
WHERE is_daily OR is_booked
