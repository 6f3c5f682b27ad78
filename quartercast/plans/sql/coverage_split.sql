-- uses: scoped_quarters, account_ramp, current_accounts
WITH facts AS (
  SELECT user_id, account_id, fq, actuals, t7d
  FROM scoped_quarters JOIN chain_members USING (chain) JOIN quarter_status USING (quarter_start)
  UNION ALL BY NAME
  SELECT * FROM account_ramp
), totals AS (
  SELECT user_id, fq, is_interim IS TRUE AS is_interim,
         coalesce(sum(COLUMNS('^(actuals|t7d|incremental|ramp_.*)$')), 0) AS "\1"
  FROM facts LEFT JOIN current_accounts USING (account_id) GROUP BY ALL
)
SELECT *, 0.9 * ramp_green + 0.5 * ramp_yellow + 0.2 * ramp_red + 0.1 * ramp_unknown AS best_deals,
       0.9 * ramp_green AS worst_deals
FROM totals
