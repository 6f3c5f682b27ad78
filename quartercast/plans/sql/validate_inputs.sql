-- uses: current_accounts, deal_attribution, name_parents
WITH checks AS (
  SELECT 'deals' AS source,
         unnest(['dates_missing', 'dates_reversed', 'amount_negative', 'health_unlisted',
                 'account_unknown', 'unattributed']) AS rule_name,
         unnest([onboarding_date IS NULL OR live_date IS NULL,
                 live_date < onboarding_date,
                 monthly_amount < 0,
                 health NOT IN ('Green', 'Yellow', 'Red'),
                 (account_id IN (SELECT account_id FROM current_accounts)) IS NOT TRUE,
                 deal_id IN (SELECT deal_id FROM open_deal_rows
                             EXCEPT SELECT deal_id FROM deal_attribution)]) AS fails
  FROM deals
  UNION ALL
  SELECT 'blockers', 'deal_unknown', (deal_id IN (SELECT deal_id FROM deals)) IS NOT TRUE
  FROM blockers
  UNION ALL
  SELECT 'usage_daily', 'key_repeated', count(*) OVER (PARTITION BY account_id, usage_date) > 1
  FROM usage_daily
  UNION ALL
  SELECT 'usage_quarterly', 'key_repeated',
         count(*) OVER (PARTITION BY account_id, quarter_start) > 1
  FROM usage_quarterly
  UNION ALL
  SELECT 'feature_daily', 'name_unmapped',
         (account_name IN (SELECT account_name FROM name_parents)) IS NOT TRUE
  FROM feature_daily
)
SELECT source, rule_name, count(checks.source) AS checked_rows,
       count(*) FILTER (fails) AS failed_rows
FROM (VALUES ('deals', 'dates_missing'), ('deals', 'dates_reversed'), ('deals', 'amount_negative'),
             ('deals', 'health_unlisted'), ('deals', 'account_unknown'), ('deals', 'unattributed'),
             ('blockers', 'deal_unknown'), ('usage_daily', 'key_repeated'),
             ('usage_quarterly', 'key_repeated'), ('feature_daily', 'name_unmapped')
     ) AS rules(source, rule_name)
LEFT JOIN checks USING (source, rule_name)
GROUP BY ALL
