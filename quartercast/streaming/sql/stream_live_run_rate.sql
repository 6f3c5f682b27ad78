-- uses: current_usage
SELECT *, (DATE '2026-07-31' - last_date)::INT AS days_left,
       quarter_to_date + t7d * days_left AS projection
FROM (SELECT account_id, max(usage_date) AS last_date, coalesce(sum(amount), 0) AS quarter_to_date,
             arg_max(coalesce(t7d, 0), usage_date) AS t7d
      FROM current_usage
      WHERE usage_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31'
      GROUP BY account_id)
