-- uses: forecast_views
SELECT user_id, email, fq, target, own_call, directs, weighted, model, actuals,
       ramp_green, ramp_yellow, ramp_red, ramp_unknown, previous, target_growth,
       baseline, baseline_label, flat_t7d, flat_t28d, best, worst
FROM forecast_views WHERE view_name = 'Org Forecast'
