-- uses: refresh_account_forecast
SELECT CASE grouping(region_2, region_3) WHEN 0 THEN 'region_3' WHEN 1 THEN 'region_2'
         ELSE 'total' END AS rollup_level,
       region_2, region_3, fq, count(DISTINCT account_id) AS account_count,
       sum(actuals) AS actuals, sum(target) AS target, sum(own_call) AS own_call,
       sum(model) AS model, sum(best) AS best, sum(worst) AS worst,
       sum(own_call) / nullif(sum(target), 0) AS attainment
FROM refresh_account_forecast GROUP BY fq, ROLLUP (region_2, region_3)
