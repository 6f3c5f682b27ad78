-- uses: current_usage, chain_members
SELECT user_id, usage_date + ((12 - isodow(usage_date)) % 7)::INT AS week_end,
       count(*) AS account_days, coalesce(sum(amount), 0) AS amount
FROM current_usage JOIN chain_members USING (chain)
WHERE business_unit = 'BU1' AND region_1 = 'WEST'
GROUP BY ALL
