-- uses: seller_actuals, seller_calls, seller_targets, quarter_status
WITH dated AS (
  SELECT * FROM seller_actuals JOIN quarter_status USING (quarter_start)
), anchors AS (
  SELECT user_id, t7d AS a7, t28d AS a28, t7d_prev AS a7_prev, t28d_prev AS a28_prev FROM dated
  QUALIFY fq = coalesce(max(fq) FILTER (is_current) OVER (PARTITION BY user_id),
                        max(fq) FILTER (is_closed) OVER (PARTITION BY user_id),
                        min(fq) OVER (PARTITION BY user_id))
), carried AS (
  SELECT * REPLACE (if(t7d <> 0, t7d, a7) AS t7d, if(t28d <> 0, t28d, a28) AS t28d,
                    if(t7d_prev <> 0, t7d_prev, a7_prev) AS t7d_prev,
                    if(t28d_prev <> 0, t28d_prev, a28_prev) AS t28d_prev)
  FROM dated JOIN anchors USING (user_id)
)
SELECT user_id, email, fq, target, if(is_closed, carried.actuals, calls.own_call) AS own_call,
       if(is_closed, carried.actuals, calls.directs) AS directs, weighted, model,
       coalesce(carried.actuals, 0) AS actuals,
       coalesce(if(is_closed, carried.actuals, calls.own_call), 0) AS outcome,
       t7d, t28d, t7d_prev, t28d_prev,
       if(is_closed, 0, t7d * days_left) AS rest_t7d,
       if(is_closed, 0, t28d * days_left) AS rest_t28d,
       coalesce((calls.own_call - coalesce(carried.actuals, 0)) / nullif(days_left, 0), 0)
         AS required_rate
FROM carried
JOIN seller_roster USING (user_id)
LEFT JOIN seller_calls AS calls USING (user_id, quarter_end)
LEFT JOIN seller_targets USING (user_id, fiscal_year, fiscal_quarter)
