-- uses: seller_submissions
SELECT *, own_call - previous_call AS call_change,
       coalesce(call_change / nullif(previous_call, 0), 0) AS call_growth
FROM (SELECT user_id, quarter_end, max(own_call) AS own_call
      FROM seller_submissions WHERE age = 1 GROUP BY ALL)
LEFT JOIN (SELECT user_id, quarter_end, max(own_call) AS previous_call
           FROM seller_submissions WHERE age = 2 GROUP BY ALL) USING (user_id, quarter_end)
