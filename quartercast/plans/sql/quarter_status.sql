-- uses: fiscal_months
SELECT fq, fiscal_year, fiscal_quarter, quarter_start, quarter_end,
       (quarter_end - quarter_start + 1)::INT AS days_in_quarter,
       DATE '2026-06-24' > quarter_end AS is_closed,
       DATE '2026-06-24' BETWEEN quarter_start AND quarter_end AS is_current,
       fiscal_year = 2027 AS in_current_year,
       cutoff,
       greatest(0, least(days_in_quarter, quarter_end - cutoff))::INT AS days_left
FROM (SELECT fq, fiscal_year, fiscal_quarter,
             min(month_start) AS quarter_start, max(month_end) AS quarter_end
      FROM fiscal_months GROUP BY ALL),
     (SELECT max(usage_date) AS cutoff FROM usage_daily)
