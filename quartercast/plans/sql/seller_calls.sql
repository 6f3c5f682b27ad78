-- uses: seller_submissions, seller_model_forecast
SELECT user_id, quarter_end, coalesce(max(own_call), 0) AS own_call,
       coalesce(max(call_with_actuals), 0) AS call_with_actuals,
       coalesce(max(directs), 0) AS directs, coalesce(max(weighted), 0) AS weighted,
       coalesce(max(model), 0) AS model
FROM seller_submissions LEFT JOIN seller_model_forecast USING (user_id, quarter_end)
WHERE age = 1 GROUP BY ALL
