-- uses: refresh_org_forecast
SELECT user_id, fq, own_call, own_call - target AS gap_to_target, own_call - best AS gap_to_best,
       own_call - worst AS gap_to_worst, own_call - flat_t7d AS gap_to_flat_t7d,
       own_call - flat_t28d AS gap_to_flat_t28d, own_call - weighted AS gap_to_weighted,
       own_call - model AS gap_to_model, own_call - directs AS gap_to_directs
FROM refresh_org_forecast
