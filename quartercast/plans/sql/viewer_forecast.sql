-- uses: refresh_org_forecast
SELECT if(forecast.email = 'ena.vorlith@example.com', 'Individual Forecast', 'Org Forecast')
         AS view_name,
       forecast.*, name, sales_level
FROM refresh_org_forecast AS forecast JOIN seller_roster USING (user_id)
WHERE regexp_matches(chain, '(^|,) *ena\.vorlith@example\.com *(,|$)')
