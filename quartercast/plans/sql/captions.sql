-- uses: forecast_views, parent_forecast_rows
-- Both captions for every combination of forecast, target and previous outcome that occurs.
WITH figures AS (
  SELECT unnest([own_call, best, worst, flat_t7d, flat_t28d, weighted, model, directs]) AS forecast,
         target, previous
  FROM (SELECT COLUMNS(*)::DECIMAL(30, 4)
        FROM (SELECT own_call, best, worst, flat_t7d, flat_t28d, weighted, model, directs, target,
                     previous
              FROM (FROM forecast_views UNION ALL BY NAME FROM parent_forecast_rows)))
), fractions AS (
  SELECT forecast, target, previous, part, unit, sign(top) * sign(bottom) < 0 AS is_negative,
         abs(top * 10000)::HUGEINT * unit AS n, nullif(abs(bottom * 10000)::HUGEINT, 0) AS d
  FROM (SELECT *, unnest(['attainment', 'growth', 'fine_growth', 'gap']) AS part,
               unnest([10, 10, 100, 10]) AS unit,
               unnest([100 * forecast, 100 * (forecast - previous), 100 * (forecast - previous),
                       forecast - target]) AS top,
               unnest([target, previous, previous, 1]) AS bottom
        FROM (SELECT DISTINCT * FROM figures))
), texts AS (
  SELECT *, n // d + (2 * (n % d) > d OR 2 * (n % d) = d AND n // d % 2 = 1)::INT AS rounded,
         if(is_negative, '-', '')
           || if(part = 'gap', format('${:,}', (rounded // unit)::BIGINT), (rounded // unit)::TEXT)
           || rtrim(rtrim('.' || substr((unit + rounded % unit)::TEXT, 2), '0'), '.')
           || if(part = 'gap', '', '%') AS text
  FROM fractions
)
SELECT forecast, target, previous, attainment || ' | ' || growth || ' | ' || gap AS caption,
       'QoQ: ' || fine_growth || ', gap: ' || gap AS growth_caption
FROM (SELECT forecast, target, previous, part, text FROM texts)
PIVOT (max(text) FOR part IN ('attainment', 'growth', 'fine_growth', 'gap'))
