SELECT month_start, last_day(month_start) AS month_end, fiscal_year, fiscal_quarter,
       'FY' || (fiscal_year - 2000) || '-Q' || fiscal_quarter AS fq
FROM (SELECT (DATE '2025-02-01' + INTERVAL (n) MONTH)::DATE AS month_start,
             (2026 + n // 12)::INT AS fiscal_year, (n % 12 // 3 + 1)::INT AS fiscal_quarter
      FROM range(24) AS months(n))
