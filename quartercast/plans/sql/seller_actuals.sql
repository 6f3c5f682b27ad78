-- uses: scoped_quarters, chain_members
SELECT user_id, quarter_start, sum(actuals) AS actuals, sum(t7d) AS t7d, sum(t28d) AS t28d,
       sum(t7d_prev) AS t7d_prev, sum(t28d_prev) AS t28d_prev
FROM scoped_quarters JOIN chain_members USING (chain) GROUP BY ALL
