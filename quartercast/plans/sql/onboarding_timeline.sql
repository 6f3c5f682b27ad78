-- uses: deal_countdown, fiscal_months
SELECT deal_id, month_start, fq, deal_name, account_name, owner_name, architect, stage_name,
       onboarding_date, live_date, monthly_amount, coalesce(health, 'Unknown') AS health,
       coalesce(blocker_count, 0) AS blocker_count, stage_age
FROM open_deal_rows
JOIN deal_countdown USING (deal_id)
JOIN fiscal_months ON month_start BETWEEN onboarding_date AND live_date
