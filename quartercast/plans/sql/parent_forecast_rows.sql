-- uses: parent_account_forecast, seller_targets, seller_submissions
SELECT user_id, false AS is_total, parent_account, fq, target, own_call, directs, weighted, model,
       actuals, previous, baseline, flat_t7d, flat_t28d, best, worst
FROM parent_account_forecast
UNION ALL
SELECT user_id, true, 'All', fq, coalesce(max(own_target.target), sum(parents.target)),
       coalesce(max(own.own_call), sum(parents.own_call)),
       coalesce(max(own.directs), sum(parents.directs)),
       sum(weighted), sum(model), sum(actuals), sum(previous), sum(baseline), sum(flat_t7d),
       sum(flat_t28d), sum(best), sum(worst)
FROM parent_account_forecast AS parents
JOIN quarter_status USING (fq)
LEFT JOIN seller_targets AS own_target USING (user_id, fiscal_year, fiscal_quarter)
LEFT JOIN (SELECT user_id, quarter_end, max(own_call) AS own_call, max(directs) AS directs
           FROM seller_submissions WHERE age = 1 GROUP BY ALL) AS own USING (user_id, quarter_end)
GROUP BY user_id, fq
