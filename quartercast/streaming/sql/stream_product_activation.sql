SELECT account_id, product, min(usage_date) AS first_date, max(usage_date) AS last_date,
       min(loaded_at) AS first_seen_at
FROM (SELECT *, 'database' AS product FROM usage_daily
      WHERE database_t28d_sum > 5000 AND database_t28d_sum_prev > 5000
      UNION ALL
      SELECT *, 'gateway' FROM usage_daily
      WHERE gateway_t28d_sum > 5000 AND gateway_t28d_sum_prev > 5000)
GROUP BY ALL
