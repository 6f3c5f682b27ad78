-- uses: fiscal_days
SELECT chain, region_2, architect, strftime(day, '%Y-%m') AS confirming_month, fiscal_year, fq,
       nullif(count(*) FILTER (days_evaluating_all_time = 0), 0) AS skipped_count,
       nullif(count(*) FILTER (days_evaluating BETWEEN 1 AND 60), 0) AS fast_count,
       nullif(count(*) FILTER (days_evaluating > 0), 0) AS timed_count,
       sum(days_evaluating) FILTER (days_evaluating > 0)::BIGINT AS days_sum
FROM deals JOIN fiscal_days ON day = confirming_date
WHERE business_unit = 'BU1' AND region_1 = 'WEST' AND stage > 3 AND architect IS NOT NULL
  AND day >= DATE '2025-02-01'
GROUP BY ALL
