-- uses: usage_measures
SELECT account_id, measure, sum(value) FILTER (fiscal_quarter = 4) AS q4_value,
       sum(value) FILTER (fiscal_quarter = 1) AS q1_value,
       sum(value) FILTER (fiscal_quarter = 2) AS q2_value,
       (q2_value - q1_value) + (q1_value - q4_value) AS increment,
       (q1_value - q4_value) / nullif(q4_value, 0) AS q1_growth,
       (q2_value - q1_value) / nullif(q1_value, 0) AS q2_growth,
       q2_value / nullif(sum(whole) FILTER (fiscal_quarter = 2), 0) AS q2_share
FROM usage_measures
WHERE fiscal_year = 2025 AND fiscal_quarter = 4 OR fiscal_year = 2026 AND fiscal_quarter <= 2
GROUP BY account_id, measure
