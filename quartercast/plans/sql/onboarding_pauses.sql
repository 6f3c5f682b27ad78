-- uses: usage_spells, open_deal_rows
WITH pauses AS (
  SELECT own.account_id, own.last_date + 1 AS pause_start, own.status,
         coalesce(later.first_date - 1, (SELECT max(usage_date) FROM usage_daily)) AS pause_end
  FROM usage_spells own LEFT JOIN usage_spells later
    ON later.account_id = own.account_id AND later.spell_number = own.spell_number + 1
  WHERE own.status <> 'ongoing'
)
SELECT deal_id, account_id, onboarding_date, live_date, pause_start, pause_end, status,
       (least(live_date, pause_end) - greatest(onboarding_date, pause_start) + 1)::INT AS idle_days
FROM open_deal_rows JOIN pauses USING (account_id)
WHERE onboarding_date <= live_date AND onboarding_date <= pause_end AND pause_start <= live_date
