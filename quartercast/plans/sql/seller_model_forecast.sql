-- uses: account_model_forecast
SELECT user_id, quarter_end, sum(model) AS model FROM account_model_forecast GROUP BY ALL
