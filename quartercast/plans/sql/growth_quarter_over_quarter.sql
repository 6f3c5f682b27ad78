-- uses: usage_measures, current_accounts
SELECT account_id, measure, account_name, owner_name, architect, size_band, annualized_usage,
       sum(value) FILTER (fiscal_quarter = 3) AS current_value,
       sum(value) FILTER (fiscal_quarter = 2) AS prior_value,
       current_value - prior_value AS increment, increment / nullif(prior_value, 0) AS growth,
       current_value / nullif(sum(whole) FILTER (fiscal_quarter = 3), 0) AS share,
       sum(planned_usage) FILTER (fiscal_quarter = 3) AS target
FROM usage_measures LEFT JOIN current_accounts USING (account_id)
WHERE fiscal_year = 2026 AND fiscal_quarter IN (2, 3)
GROUP BY account_id, measure, account_name, owner_name, architect, size_band, annualized_usage
