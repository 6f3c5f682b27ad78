-- uses: account_submissions, account_model_forecast
SELECT user_id, account_id, quarter_end, coalesce(sum(own_call), 0) AS own_call,
       coalesce(sum(call_with_actuals), 0) AS call_with_actuals,
       coalesce(sum(own_call), 0) AS directs, coalesce(sum(weighted), 0) AS weighted,
       coalesce(max(quarterly), 0) AS model
FROM account_submissions
LEFT JOIN (SELECT user_id, account_id, quarter_end, max(model) AS quarterly
           FROM account_model_forecast GROUP BY ALL) USING (user_id, account_id, quarter_end)
WHERE user_id IN (SELECT user_id FROM seller_roster)
GROUP BY ALL
