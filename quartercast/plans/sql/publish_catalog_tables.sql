-- uses: current_usage, current_accounts, refresh_account_forecast
SELECT account_id, account_name, owner_id, coalesce(usage_days, 0) AS usage_days, last_date, amount,
       coalesce(forecast_rows, 0) AS forecast_rows, best, worst
FROM current_accounts
LEFT JOIN (SELECT account_id, count(*) AS usage_days, max(usage_date) AS last_date,
                  sum(amount) AS amount
           FROM current_usage GROUP BY ALL) USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS forecast_rows, sum(best) FILTER (fq = 'FY27-Q2') AS best,
                  sum(worst) FILTER (fq = 'FY27-Q2') AS worst
           FROM refresh_account_forecast GROUP BY ALL) USING (account_id)
