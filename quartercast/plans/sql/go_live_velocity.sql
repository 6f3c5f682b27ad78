-- uses: fiscal_days
SELECT chain, region_2, architect, fiscal_year, fq,
       nullif(count(*) FILTER (days_live_all_time = 0), 0) AS skipped_count,
       nullif(count(*) FILTER (days_live BETWEEN 1 AND 60), 0) AS fast_count,
       nullif(count(*) FILTER (days_live > 0), 0) AS timed_count,
       sum(days_live) FILTER (days_live > 0)::BIGINT AS days_sum
FROM deals JOIN fiscal_days ON day = actual_live_date
WHERE business_unit = 'BU1' AND region_1 = 'WEST' AND stage = 6 AND architect IS NOT NULL
  AND day >= DATE '2025-02-01'
GROUP BY ALL
