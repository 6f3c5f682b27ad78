-- uses: current_usage, current_accounts
WITH matched AS (
  SELECT account_id, usage_date, amount,
         coalesce(max(snapshot_date) FILTER (snapshot_date <= usage_date), min(snapshot_date))
           AS snapshot_date
  FROM current_usage LEFT JOIN accounts USING (account_id) GROUP BY ALL
)
SELECT account_id, date_trunc('month', usage_date)::DATE AS month_start,
       CASE WHEN snapshot_date <= usage_date THEN 'as_of'
            WHEN snapshot_date > usage_date THEN 'backdated' ELSE 'unknown' END AS basis,
       snapshot_date, owner_id, owner_name, current_owner_id,
       owner_id IS DISTINCT FROM current_owner_id AS is_reassigned,
       count(*) AS usage_days, coalesce(sum(amount), 0) AS amount
FROM matched
LEFT JOIN (SELECT DISTINCT * FROM accounts) USING (account_id, snapshot_date)
LEFT JOIN (SELECT account_id, owner_id AS current_owner_id FROM current_accounts) USING (account_id)
GROUP BY ALL
