-- uses: forecast_variance, forecast_labels
SELECT figures.view_name, figures.user_id, figures.account_id, figures.fq, figures.account_name,
       member.* EXCLUDE (user_id, chain, region_2, region_3),
       if(figures.view_name = 'Org Forecast', member.region_2, figures.region_2) AS region_2,
       if(figures.view_name = 'Org Forecast', member.region_3, figures.region_3) AS region_3,
       is_closed, is_current, days_left, target, own_call, directs, weighted, model, actuals,
       outcome, t7d, t28d, t7d_prev, t28d_prev, rest_t7d, rest_t28d, required_rate,
       ramp_green, ramp_yellow, ramp_red, ramp_unknown, previous, target_growth, baseline,
       baseline_label, flat_t7d, flat_t28d, best, worst,
       if(is_closed, 0, actuals) AS open_actuals,
       1.05 * baseline AS best_baseline, 0.95 * baseline AS worst_baseline,
       0.9 * ramp_green AS expected_green, 0.5 * ramp_yellow AS expected_yellow,
       0.2 * ramp_red AS expected_red, 0.1 * ramp_unknown AS expected_unknown,
       gaps.* EXCLUDE (view_name, user_id, account_id, fq, account_name),
       labels.* EXCLUDE (view_name, user_id, account_id, fq)
FROM forecast_views AS figures
JOIN seller_roster AS member USING (user_id)
JOIN forecast_variance AS gaps
  ON (gaps.user_id, gaps.fq) = (figures.user_id, figures.fq)
  AND gaps.account_id IS NOT DISTINCT FROM figures.account_id
JOIN forecast_labels AS labels
  ON (labels.user_id, labels.fq) = (figures.user_id, figures.fq)
  AND labels.account_id IS NOT DISTINCT FROM figures.account_id
