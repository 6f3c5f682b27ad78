-- uses: account_actuals, account_calls, account_targets, quarter_status
WITH dated AS (
  SELECT * FROM account_actuals JOIN quarter_status USING (quarter_start)
), anchors AS (
  SELECT user_id, account_id, t7d AS a7, t28d AS a28, t7d_prev AS a7_prev, t28d_prev AS a28_prev
  FROM dated
  WINDOW account AS (PARTITION BY user_id, account_id)
  QUALIFY fq = coalesce(max(fq) FILTER (is_current) OVER account,
                        max(fq) FILTER (is_closed) OVER account, min(fq) OVER account)
), carried AS (
  SELECT * REPLACE (if(t7d <> 0, t7d, a7) AS t7d, if(t28d <> 0, t28d, a28) AS t28d,
                    if(t7d_prev <> 0, t7d_prev, a7_prev) AS t7d_prev,
                    if(t28d_prev <> 0, t28d_prev, a28_prev) AS t28d_prev)
  FROM dated JOIN anchors USING (user_id, account_id)
)
SELECT user_id, account_id, fq, account_name, carried.region_2, carried.region_3,
       coalesce(target, 0) AS target,
       if(is_closed, actuals, coalesce(calls.own_call, 0)) AS own_call,
       if(is_closed, actuals, coalesce(calls.directs, 0)) AS directs,
       coalesce(weighted, 0) AS weighted, coalesce(model, 0) AS model, actuals,
       if(is_closed, actuals, coalesce(calls.own_call, 0)) AS outcome,
       t7d, t28d, t7d_prev, t28d_prev,
       if(is_closed, 0, t7d * days_left) AS rest_t7d,
       if(is_closed, 0, t28d * days_left) AS rest_t28d,
       coalesce((calls.own_call - actuals) / nullif(days_left, 0), 0) AS required_rate
FROM carried
LEFT JOIN account_calls AS calls USING (user_id, account_id, quarter_end)
LEFT JOIN account_targets USING (user_id, account_id, fiscal_year, fiscal_quarter)
