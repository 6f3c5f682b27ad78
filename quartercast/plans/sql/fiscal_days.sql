-- The fiscal period of every date that occurs on a deal or in quarterly usage.
SELECT day, fiscal_year, fiscal_quarter,
       'FY' || lpad((fiscal_year % 100)::TEXT, 2, '0') || '-Q' || fiscal_quarter AS fq
FROM (SELECT day, (year(day) + (month(day) > 1)::INT)::INT AS fiscal_year,
             ((month(day) + 10) % 12 // 3 + 1)::INT AS fiscal_quarter
      FROM (SELECT unnest([onboarding_date, live_date, confirming_date, actual_live_date]) AS day
            FROM deals
            UNION
            SELECT quarter_start FROM usage_quarterly))
