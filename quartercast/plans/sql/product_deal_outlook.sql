-- uses: scoped_usage, fiscal_days
WITH entries AS (
  SELECT account_id, fiscal_year, fiscal_quarter, entry.product,
         coalesce(entry.weighted, 0) AS weighted, coalesce(entry.deal_count, 0) AS deal_count
  FROM (SELECT *, unnest(product_deals) AS entry FROM usage_quarterly)
  JOIN fiscal_days ON day = quarter_start
  WHERE fiscal_year >= 2027
), outlook AS (
  SELECT account_id, fiscal_year || ' Q' || fiscal_quarter AS quarter_name,
         fiscal_year = 2027 AS is_current_year,
         sum(if(product = 'models', weighted, 0)) AS models_weighted,
         sum(if(product = 'models', deal_count, 0))::BIGINT AS models_deals,
         sum(if(product = 'dashboards', weighted, 0)) AS dashboards_weighted,
         sum(if(product = 'dashboards', deal_count, 0))::BIGINT AS dashboards_deals,
         sum(if(product = 'warehouse', weighted, 0)) AS warehouse_weighted,
         sum(if(product = 'warehouse', deal_count, 0))::BIGINT AS warehouse_deals,
         sum(if(product = 'gateway', weighted, 0)) AS gateway_weighted,
         sum(if(product = 'gateway', deal_count, 0))::BIGINT AS gateway_deals,
         sum(if(product = 'database', weighted, 0)) AS database_weighted,
         sum(if(product = 'database', deal_count, 0))::BIGINT AS database_deals
  FROM entries GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT account_id, parent_account, chain, region_2
      FROM scoped_usage WHERE t7d > 0 AND fiscal_year >= 2026)
LEFT JOIN outlook USING (account_id)
