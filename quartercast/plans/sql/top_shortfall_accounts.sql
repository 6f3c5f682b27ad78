-- uses: refresh_account_forecast, reporting_lines
SELECT viewer_id,
       row_number() OVER (PARTITION BY viewer_id
                          ORDER BY target - flat_t7d DESC, account_id, user_id)::INT AS place,
       account_id, user_id, account_name, target, flat_t7d, target - flat_t7d AS shortfall
FROM refresh_account_forecast JOIN reporting_lines USING (user_id)
WHERE fq = 'FY27-Q2' AND target > flat_t7d
QUALIFY place <= 10
