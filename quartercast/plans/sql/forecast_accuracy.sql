-- uses: seller_actuals, quarter_status
WITH calls AS (
  SELECT * FROM submissions JOIN quarter_status USING (quarter_end)
  WHERE grain = 'seller' AND business_unit = 'BU1' AND region_1 = 'WEST'
    AND snapshot_date BETWEEN quarter_start AND quarter_end
  QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY fq)
), models AS (
  SELECT * FROM model_forecasts JOIN quarter_status USING (quarter_end)
  WHERE date_grain = 'Fiscal Quarter' AND business_unit = 'BU1' AND region_1 = 'WEST'
    AND snapshot_date BETWEEN quarter_start AND quarter_end
  QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY fq)
)
SELECT user_id, fq, actuals, own_call, model,
       (own_call - actuals) / nullif(actuals, 0) AS call_error,
       (model - actuals) / nullif(actuals, 0) AS model_error
FROM seller_actuals
JOIN quarter_status USING (quarter_start)
JOIN seller_roster USING (user_id)
LEFT JOIN (SELECT email, fq, max(own_call) AS own_call FROM calls GROUP BY ALL) USING (email, fq)
LEFT JOIN (SELECT user_id, fq, sum(forecast) AS model
           FROM models JOIN chain_members USING (chain) GROUP BY ALL) USING (user_id, fq)
WHERE is_closed
