-- uses: open_deal_rows
WITH milestones AS (
  SELECT deal_id, what, if(k = 5, days_to_live, days_to_onboarding) AS days,
         (days >= 0 AND (stage < k AND days < (k - stage) * 30
                         OR stage = k AND days < 30 AND health <> 'Green')) IS TRUE AS at_risk,
         if(at_risk, what || ' in ' || days || ' days from stage ' || stage_name
                       || if(stage = k, ' (' || health || ')', ''), 'Ok') AS message
  FROM open_deal_rows, (VALUES ('Go live', 5), ('Onboarding', 4)) AS kinds(what, k)
)
SELECT deal_id, live.at_risk AS live_at_risk, onboarding.at_risk AS onboarding_at_risk,
       live.message AS live_message, onboarding.message AS onboarding_message,
       CASE WHEN onboarding.at_risk THEN 'Slippage risk with onboarding date'
            WHEN live.at_risk THEN 'Slippage risk with live date'
            ELSE 'No Risk' END AS slippage_label
FROM milestones AS live JOIN milestones AS onboarding USING (deal_id)
WHERE live.what = 'Go live' AND onboarding.what = 'Onboarding'
