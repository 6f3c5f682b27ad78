-- uses: account_quotas, account_submissions, current_accounts, chain_members, quarter_status
WITH plans AS (
  SELECT parent_account, chain, fq, target
  FROM account_quotas
  JOIN current_accounts USING (account_id)
  JOIN quarter_status USING (fiscal_year, fiscal_quarter)
  WHERE business_unit = 'BU1' AND region_1 = 'WEST'
  UNION ALL BY NAME
  SELECT parent_account, chain, fq, own_call, weighted, model,
         coalesce(organic_baseline, 0) + coalesce(model_out_of_plan, 0)
           + coalesce(plan_adjustment, 0) + coalesce(open_in_plan, 0) AS directs
  FROM account_submissions
  JOIN current_accounts USING (account_id)
  JOIN quarter_status USING (quarter_end)
)
SELECT user_id, parent_account, fq, sum(target) AS target, sum(own_call) AS own_call,
       sum(weighted) AS weighted, sum(model) AS model, sum(directs) AS directs
FROM plans JOIN chain_members USING (chain)
WHERE parent_account IS NOT NULL GROUP BY ALL
