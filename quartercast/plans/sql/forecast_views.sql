-- uses: seller_run_rate, account_run_rate, refresh_ramp_projections, account_ramp
WITH stacked AS (
  SELECT 'Org Forecast' AS view_name, rate.*, 'All' AS account_name, COLUMNS('^ramp_')
  FROM seller_run_rate AS rate LEFT JOIN refresh_ramp_projections USING (user_id, fq)
  UNION ALL BY NAME
  SELECT 'Account Forecast' AS view_name, rate.*, COLUMNS('^ramp_')
  FROM account_run_rate AS rate LEFT JOIN account_ramp USING (user_id, account_id, fq)
), ordered AS (
  SELECT * REPLACE (coalesce(ramp_green, 0) AS ramp_green, coalesce(ramp_yellow, 0) AS ramp_yellow,
                    coalesce(ramp_red, 0) AS ramp_red, coalesce(ramp_unknown, 0) AS ramp_unknown),
         lag(outcome, 1, 0) OVER (PARTITION BY view_name, user_id, account_id ORDER BY fq)
           AS previous
  FROM stacked
)
SELECT ordered.*, is_closed, is_current, days_left,
       coalesce((target - previous) / nullif(previous, 0), 0) AS target_growth,
       CASE WHEN is_closed THEN 0 WHEN is_current THEN rest_t7d ELSE previous END AS baseline,
       CASE WHEN is_closed THEN 'Baseline' WHEN is_current THEN 'Baseline (T7D Projection + OG)'
            ELSE 'Baseline (previous quarter''s forecast) + OG' END AS baseline_label,
       if(is_closed, 0, actuals + rest_t7d) AS flat_t7d,
       if(is_closed, 0, actuals + rest_t28d) AS flat_t28d,
       actuals + 1.05 * baseline + 0.9 * ramp_green + 0.5 * ramp_yellow + 0.2 * ramp_red
         + 0.1 * ramp_unknown AS best,
       actuals + 0.95 * baseline + 0.9 * ramp_green AS worst
FROM ordered JOIN quarter_status USING (fq)
