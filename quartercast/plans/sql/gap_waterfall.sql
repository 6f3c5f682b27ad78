-- uses: viewer_forecast
SELECT user_id, fq, gap_name, name, sales_level, own_call, target, gap
FROM (SELECT *, unnest(['Gap to Target', 'Gap to DS', 'Gap to Worst Case', 'Gap to Best Case',
                        'Gap to T7D Proj', 'Gap to WP']) AS gap_name,
             unnest([(own_call - target)::DOUBLE, (own_call - model)::DOUBLE,
                     (own_call - worst)::DOUBLE, (own_call - best)::DOUBLE,
                     (own_call - flat_t7d)::DOUBLE, (own_call - weighted)::DOUBLE]) AS gap
      FROM viewer_forecast)
WHERE gap IS NOT NULL
