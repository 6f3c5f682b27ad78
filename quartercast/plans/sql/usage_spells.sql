-- uses: current_usage
WITH gaps AS (
  SELECT account_id, usage_date, amount,
         usage_date - lag(usage_date) OVER (PARTITION BY account_id ORDER BY usage_date) AS gap
  FROM current_usage WHERE amount > 0
), numbered AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 7)
            OVER (PARTITION BY account_id ORDER BY usage_date) AS spell_number
  FROM gaps
)
SELECT account_id, spell_number::INT AS spell_number, min(usage_date) AS first_date,
       max(usage_date) AS last_date, count(*) AS active_days, sum(amount) AS amount,
       (max(gap) FILTER (gap > 7) - 1)::INT AS idle_days_before,
       CASE WHEN spell_number < max(spell_number) OVER (PARTITION BY account_id) THEN 'resumed'
            WHEN max(usage_date) + 7 <= (SELECT max(usage_date) FROM usage_daily) THEN 'churned'
            ELSE 'ongoing' END AS status
FROM numbered GROUP BY account_id, numbered.spell_number
