-- uses: forecast_views
SELECT view_name, user_id, account_id, fq, account_name,
       own_call - target AS gap_own_call, best - target AS gap_best, worst - target AS gap_worst,
       flat_t7d - target AS gap_flat_t7d, flat_t28d - target AS gap_flat_t28d,
       weighted - target AS gap_weighted, model - target AS gap_model,
       directs - target AS gap_directs,
       own_call - previous AS delta_own_call, best - previous AS delta_best,
       worst - previous AS delta_worst, flat_t7d - previous AS delta_flat_t7d,
       flat_t28d - previous AS delta_flat_t28d, weighted - previous AS delta_weighted,
       model - previous AS delta_model, directs - previous AS delta_directs,
       own_call - directs AS call_minus_directs,
       coalesce(own_call / nullif(target, 0), 0) AS own_call_attainment,
       coalesce(delta_own_call / nullif(previous, 0), 0) AS own_call_growth,
       coalesce(directs / nullif(target, 0), 0) AS directs_attainment,
       coalesce(delta_directs / nullif(previous, 0), 0) AS directs_growth,
       coalesce(t7d - t7d_prev, 0) AS t7d_change, coalesce(t28d - t28d_prev, 0) AS t28d_change,
       coalesce(t7d_change / nullif(t7d_prev, 0), 0) AS t7d_growth,
       coalesce(t28d_change / nullif(t28d_prev, 0), 0) AS t28d_growth
FROM forecast_views
