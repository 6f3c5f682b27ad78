-- uses: parent_forecast_rows, captions
SELECT totals.*, (totals.target - totals.previous) / nullif(totals.previous, 0) AS target_growth,
       own_call - totals.target AS gap_to_target, own_call - best AS gap_to_best,
       own_call - worst AS gap_to_worst, caption AS label_own_call
FROM parent_forecast_rows AS totals
LEFT JOIN captions
  ON forecast = own_call::DECIMAL(30, 4) AND captions.target = totals.target::DECIMAL(30, 4)
  AND captions.previous = totals.previous::DECIMAL(30, 4)
