WITH moves AS (
  SELECT DISTINCT change.*,
    CASE WHEN stage_prior IS NULL OR stage_latest > stage_prior THEN 1
         WHEN stage_latest = stage_prior THEN 0 ELSE -1 END AS stage_direction,
    CASE WHEN live_date_prior IS NULL OR live_date_latest < live_date_prior THEN 1
         WHEN live_date_latest = live_date_prior THEN 0 ELSE -1 END AS date_direction,
    CASE WHEN amount_prior IS NULL OR amount_latest > amount_prior THEN 1
         WHEN amount_latest = amount_prior THEN 0 ELSE -1 END AS amount_direction,
    abs(live_date_latest - live_date_prior) || ' days from ' || live_date_prior AS days,
    trunc(abs(amount_latest - amount_prior))::BIGINT || ' per quarter' AS dollars
  FROM deal_changes AS change JOIN deals USING (deal_id, live_quarter)
  WHERE period = 'week' AND change_type <> 'no change' AND stage_latest = stage
    AND amount_latest = quarterly_amount AND business_unit = 'BU1' AND region_1 = 'WEST'
)
SELECT deal_id, stage_direction, date_direction, amount_direction,
  if(stage_prior IS NULL, 'New in pipeline',
     CASE stage_direction WHEN 1 THEN 'Advanced from stage ' || stage_prior
       WHEN 0 THEN 'No stage change' ELSE 'Regressed from stage ' || stage_prior END) AS stage_text,
  if(live_date_prior IS NULL, 'New in pipeline',
     CASE date_direction WHEN 1 THEN 'Pulled forward by ' || days
       WHEN 0 THEN 'No target date change' ELSE 'Pushed back by ' || days END) AS date_text,
  if(amount_prior IS NULL, 'New in pipeline',
     CASE amount_direction WHEN 1 THEN 'Increased by $' || dollars
       WHEN 0 THEN 'No amount change' ELSE 'Decreased by $' || dollars END) AS amount_text,
  (live_date_latest - live_date_prior)::INT AS day_delta,
  amount_latest - amount_prior AS amount_delta,
  CASE WHEN -1 IN (stage_direction, date_direction, amount_direction) THEN 'Negative change'
       WHEN 1 IN (stage_direction, date_direction, amount_direction) THEN 'Positive change'
       ELSE 'No change' END AS change_label
FROM moves
