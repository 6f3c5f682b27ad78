-- uses: open_deal_rows
SELECT deal_id,
       CASE WHEN coalesce(days_in_stage, 0) <= 30 THEN '0-30 days'
            WHEN days_in_stage <= 60 THEN '31-60 days'
            WHEN days_in_stage <= 120 THEN '61-120 days' ELSE '120+ days' END AS stage_age,
       days_to_live, days_to_onboarding, (days_to_live < 0) IS TRUE AS is_overdue
FROM open_deal_rows
