-- uses: current_usage
SELECT account_id, usage_date, parent_account, chain, amount, t7d, t28d, loaded_at
FROM current_usage
