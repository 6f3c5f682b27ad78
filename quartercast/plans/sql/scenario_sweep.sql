-- uses: refresh_org_forecast
SELECT user_id, fq, growth_pct, confidence_pct, adjustment,
       actuals + baseline * growth_pct * 0.01 + adjustment + confidence_pct * 0.01
         * (0.9 * ramp_green + 0.5 * ramp_yellow + 0.2 * ramp_red + 0.1 * ramp_unknown)
         AS projection,
       projection - target AS gap, gap >= 0 AS meets_target
FROM refresh_org_forecast, unnest([90, 95, 100, 105, 110]) AS growths(growth_pct),
     unnest([50, 75, 100]) AS confidences(confidence_pct),
     unnest([0, 25000]) AS adjustments(adjustment)
WHERE fq >= 'FY27-Q2'
