-- uses: open_deal_rows, fiscal_days
SELECT deal_id, account_id, stage, coalesce(monthly_amount, 0) AS monthly_amount,
       coalesce(blocker_count, 0) AS blocker_count, coalesce(specialist, 'No') AS specialist,
       coalesce(partner, 'No') AS partner, coalesce(health, 'Unknown') AS health,
       make_date(year(onboarding_date), month(onboarding_date), 15) AS onboarding_mid,
       make_date(year(live_date), month(live_date), 15) AS live_mid,
       (live_date - onboarding_date)::INT AS ramp_days,
       onboarding.fq AS onboarding_fq, live.fq AS live_fq,
       '<a href="https://crm.example.com/deals/' || deal_id || '" target="_blank">'
         || replace(replace(replace(deal_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         || '</a>' AS deal_link
FROM open_deal_rows
LEFT JOIN fiscal_days AS onboarding ON onboarding.day = onboarding_date
LEFT JOIN fiscal_days AS live ON live.day = live_date
