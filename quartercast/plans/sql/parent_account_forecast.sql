-- uses: scoped_quarters, parent_account_plans, seller_monthly_ramp
WITH dated AS (
  SELECT user_id, parent_account, fq, is_closed, is_current, days_left,
         coalesce(sum(actuals), 0) AS actuals, sum(t7d) AS t7d, sum(t28d) AS t28d
  FROM scoped_quarters JOIN chain_members USING (chain) JOIN quarter_status USING (quarter_start)
  GROUP BY ALL
), anchors AS (
  SELECT * FROM dated
  WINDOW parent AS (PARTITION BY user_id, parent_account)
  QUALIFY fq = coalesce(max(fq) FILTER (is_current) OVER parent,
                        max(fq) FILTER (is_closed) OVER parent, min(fq) OVER parent)
), carried AS (
  SELECT dated.* REPLACE (coalesce(dated.t7d, anchors.t7d) AS t7d,
                          coalesce(dated.t28d, anchors.t28d) AS t28d)
  FROM dated JOIN anchors
    ON anchors.user_id = dated.user_id
    AND anchors.parent_account IS NOT DISTINCT FROM dated.parent_account
), joined AS (
  SELECT carried.*, target, own_call, directs, weighted, model,
         coalesce(COLUMNS('^(ramp_.*)'), 0) AS "\1",
         coalesce(lag(if(is_closed, actuals, own_call))
                    OVER (PARTITION BY user_id, parent_account ORDER BY fq), 0) AS previous
  FROM carried
  LEFT JOIN parent_account_plans USING (user_id, parent_account, fq)
  LEFT JOIN (SELECT user_id, parent_account, fq, sum(COLUMNS('^ramp_'))
             FROM seller_monthly_ramp JOIN deals USING (deal_id)
             GROUP BY ALL) USING (user_id, parent_account, fq)
)
SELECT user_id, parent_account, fq, target, own_call, directs, weighted, model, actuals, t7d, t28d,
       ramp_green, ramp_yellow, ramp_red, ramp_unknown, previous,
       CASE WHEN is_closed THEN 0 WHEN is_current THEN t7d * days_left
            ELSE previous END AS baseline,
       if(is_closed, 0, actuals + t7d * days_left) AS flat_t7d,
       if(is_closed, 0, actuals + t28d * days_left) AS flat_t28d,
       actuals + 1.05 * baseline + 0.9 * ramp_green + 0.5 * ramp_yellow + 0.2 * ramp_red
         + 0.1 * ramp_unknown AS best,
       actuals + 0.95 * baseline + 0.9 * ramp_green AS worst,
       (target - previous) / nullif(previous, 0) AS target_growth,
       (own_call - actuals) / nullif(days_left, 0) AS required_rate,
       own_call - target AS gap_to_target, own_call - best AS gap_to_best,
       own_call - worst AS gap_to_worst
FROM joined
