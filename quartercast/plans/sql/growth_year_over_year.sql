-- uses: usage_measures, current_accounts
SELECT usage_measures.region_3, owner_name, measure,
       sum(value) FILTER (fiscal_year = 2026) AS current_value,
       sum(value) FILTER (fiscal_year = 2025) AS prior_value,
       current_value - prior_value AS increment, increment / nullif(prior_value, 0) AS growth,
       current_value / nullif(sum(whole) FILTER (fiscal_year = 2026), 0) AS share,
       sum(planned_usage) FILTER (fiscal_year = 2026) AS target
FROM usage_measures LEFT JOIN current_accounts USING (account_id)
WHERE fiscal_year IN (2025, 2026)
GROUP BY usage_measures.region_3, owner_name, measure
