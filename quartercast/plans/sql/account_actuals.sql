-- uses: scoped_quarters, seller_roster, account_territory
SELECT owner_id AS user_id, account_id, quarter_start, max(account_name) AS account_name,
       territory.region_2, territory.region_3, coalesce(sum(actuals), 0) AS actuals,
       coalesce(sum(t7d), 0) AS t7d, coalesce(sum(t28d), 0) AS t28d,
       coalesce(sum(t7d_prev), 0) AS t7d_prev, coalesce(sum(t28d_prev), 0) AS t28d_prev
FROM scoped_quarters LEFT JOIN account_territory AS territory USING (account_id)
WHERE owner_id IN (SELECT user_id FROM seller_roster)
GROUP BY ALL
