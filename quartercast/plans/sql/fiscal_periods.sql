-- uses: fiscal_days
SELECT deal_id, milestone, day AS milestone_date, fiscal_year, fiscal_quarter, fq,
       make_date(fiscal_year - 1, 2, 1) AS year_start
FROM (SELECT deal_id, 'onboarding_date' AS milestone, onboarding_date AS day FROM deals
      UNION ALL SELECT deal_id, 'confirming_date', confirming_date FROM deals
      UNION ALL SELECT deal_id, 'actual_live_date', actual_live_date FROM deals)
JOIN fiscal_days USING (day)
