SELECT DISTINCT * FROM usage_daily
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY account_id, usage_date)
