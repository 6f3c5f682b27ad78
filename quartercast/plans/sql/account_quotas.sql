SELECT account_id, fiscal_year, try_cast(right(quarter_label, 1) AS INT) AS fiscal_quarter,
       max(target) AS target
FROM quotas
WHERE grain = 'account' AND right(quarter_label, 1) IN ('1', '2', '3', '4')
  AND fiscal_year IS NOT NULL
GROUP BY ALL
