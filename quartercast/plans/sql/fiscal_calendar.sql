-- uses: quarter_status
SELECT month_start, month_end, year(month_start) AS calendar_year,
       month(month_start) AS calendar_month, fiscal_year, fiscal_quarter, fq,
       if(is_closed, fiscal_quarter, NULL) AS closed_quarter,
       if(is_current, fiscal_quarter, 0) AS current_quarter, day(month_end) AS days_in_month,
       (SELECT count(DISTINCT usage_date) FROM usage_daily
        WHERE business_unit = 'BU1' AND region_1 = 'WEST'
          AND usage_date BETWEEN month_start AND month_end) AS days_with_usage
FROM fiscal_months JOIN quarter_status USING (fiscal_year, fiscal_quarter, fq)
