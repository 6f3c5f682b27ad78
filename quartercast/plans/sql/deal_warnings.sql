-- uses: open_deal_rows
SELECT deal_id, rule_number, message
FROM (SELECT *, days_to_live BETWEEN 0 AND 30 AS live_soon,
             days_to_onboarding BETWEEN 0 AND 30 AS onboarding_soon
      FROM open_deal_rows),
     LATERAL (VALUES
       (1, 'Go live < 30 / Not U5', live_soon AND stage < 5),
       (2, 'Go live < 30 days / Red', live_soon AND health = 'Red'),
       (3, 'Go live < 30 days / Yellow', live_soon AND health = 'Yellow'),
       (4, 'Go live < 30', live_soon),
       (5, 'Onboarding < 30 / Red', onboarding_soon AND stage < 5 AND health = 'Red'),
       (6, 'Onboarding < 30 / Yellow', onboarding_soon AND stage < 5 AND health = 'Yellow'),
       (7, 'Onboarding < 30 / <=U3', onboarding_soon AND stage <= 3),
       (8, 'Onboarding < 30 / U4', onboarding_soon AND stage = 4)
     ) AS rules(rule_number, message, applies)
WHERE applies
