WITH labels AS (
  SELECT 'deals' AS source, live_quarter AS label FROM deals
  UNION ALL SELECT 'quotas', quarter_label FROM quotas
  UNION ALL SELECT 'usage_daily', quarter_label FROM usage_daily
), spellings AS (
  SELECT (2000 + y)::INT AS fiscal_year, q::INT AS fiscal_quarter,
         printf('FY%02d-Q%d', y, q) AS fq, printf('FY''%02d Q%d', y, q) AS source_form,
         printf('FY%02d Q%d', y, q) AS plain_form, printf('20%02d Q%d', y, q) AS year_form
  FROM range(100) AS years(y), range(1, 5) AS quarters(q)
)
SELECT *
FROM (SELECT source, label, count(*) AS row_count FROM labels WHERE label IS NOT NULL GROUP BY ALL)
LEFT JOIN spellings ON label IN (fq, source_form, plain_form, year_form)
