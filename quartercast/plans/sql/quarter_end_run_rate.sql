-- uses: scoped_usage
SELECT parent_account, fq, chain, region_2, fiscal_year, usage_date,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01 AS t28d
FROM (SELECT parent_account, replace(replace(quarter_label, '''', ''), ' ', '-') AS fq, chain,
             region_2, fiscal_year, usage_date, (sum(t28d) * 100)::HUGEINT AS cents,
             count(t28d) AS n
      FROM scoped_usage WHERE fiscal_year >= 2026 GROUP BY ALL)
QUALIFY row_number() OVER (
  PARTITION BY parent_account, fq
  ORDER BY usage_date DESC, chain NULLS FIRST, region_2 NULLS FIRST, fiscal_year) = 1
