-- uses: refresh_account_forecast
SELECT forecast.*, name, sales_level
FROM refresh_account_forecast AS forecast JOIN seller_roster USING (user_id)
WHERE regexp_matches(chain, '(^|,) *ena\.vorlith@example\.com *(,|$)')
