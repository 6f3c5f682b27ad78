-- uses: document_compliance
SELECT deal_id, concat_ws('; ',
    if(health IS NULL, 'Health status not defined', NULL),
    if(days_to_live < 0, 'Go live date in the past', NULL),
    if(days_to_onboarding < 0 AND stage < 5, 'Past Onboarding date / not U5', NULL),
    if(days_to_live BETWEEN 0 AND 30 AND health = 'Red', 'Go live < 30 days / Red', NULL),
    if(eval_doc = 'Required', 'Eval doc required', NULL),
    if(onboarding_doc IS NULL AND stage = 4 AND monthly_amount >= 10000,
       'Onboarding doc required', NULL)) AS hygiene_rules,
  hygiene_rules <> '' AS has_hygiene_issues
FROM open_deal_rows JOIN document_compliance USING (deal_id)
