-- uses: deal_warnings
SELECT deal_id, live IS NOT NULL AS live_at_risk, onboarding IS NOT NULL AS onboarding_at_risk,
       coalesce(live, 'Ok') AS live_message, coalesce(onboarding, 'Ok') AS onboarding_message,
       CASE WHEN onboarding_at_risk THEN 'Slippage risk with onboarding date'
            WHEN live_at_risk THEN 'Slippage risk with live date'
            ELSE 'No Risk' END AS slippage_label
FROM (SELECT deal_id, arg_min(message, rule_number) FILTER (rule_number IN (1, 2, 3)) AS live,
             arg_min(message, rule_number) FILTER (rule_number IN (5, 6, 7)) AS onboarding
      FROM open_deal_rows LEFT JOIN deal_warnings USING (deal_id) GROUP BY deal_id)
