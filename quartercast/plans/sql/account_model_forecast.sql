-- uses: chain_members
WITH scoped AS (SELECT * FROM model_forecasts WHERE business_unit = 'BU1' AND region_1 = 'WEST')
SELECT user_id, account_id, quarter_end, month_end, sum(forecast) AS model
FROM scoped JOIN chain_members USING (chain)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM scoped) AND date_grain = 'Fiscal Quarter'
GROUP BY ALL
