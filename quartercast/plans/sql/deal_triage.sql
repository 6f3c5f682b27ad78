-- uses: deal_warnings
WITH findings AS (
  SELECT deal_id, 10 + rule_number AS urgency, 'Warning' AS category, message
  FROM deal_warnings JOIN open_deal_rows USING (deal_id)
  WHERE rule_number > 4 OR days_to_live < 30
  UNION ALL
  SELECT deal_id, urgency, category, message
  FROM open_deal_rows, LATERAL (VALUES
    (1, 'Hygiene', 'Go live date in the past', days_to_live < 0),
    (2, 'Hygiene', 'Health status not defined', health IS NULL),
    (3, 'Hygiene', 'Past Onboarding date / not U5', days_to_onboarding < 0 AND stage < 5),
    (21, 'Opportunity', 'Go live < 60 / U5', days_to_live < 60 AND stage = 5),
    (22, 'Opportunity', 'Tech win to accelerate',
     days_to_onboarding BETWEEN 0 AND 60 AND stage IN (2, 3)),
    (99, NULL, NULL, true)
  ) AS rules(urgency, category, message, applies)
  WHERE applies
)
SELECT deal_id, category, message FROM findings
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY urgency) = 1
