-- uses: parent_forecast_summary
SELECT forecast.*, name, sales_level
FROM parent_forecast_summary AS forecast JOIN seller_roster USING (user_id)
WHERE regexp_matches(chain, '(^|,) *ena\.vorlith@example\.com *(,|$)')
