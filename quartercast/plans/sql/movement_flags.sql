-- uses: open_deal_rows, deal_movement
SELECT *,
       (stage_direction = 1)::INT AS stage_advanced, (stage_direction = -1)::INT AS stage_regressed,
       (date_direction = 1)::INT AS date_pulled, (date_direction = -1)::INT AS date_pushed,
       (amount_direction = 1)::INT AS amount_grew, (amount_direction = -1)::INT AS amount_shrank
FROM (SELECT deal_id, coalesce(stage_direction, 0) AS stage_direction,
             coalesce(date_direction, 0) AS date_direction,
             coalesce(amount_direction, 0) AS amount_direction,
             coalesce(stage_text, 'No stage change') AS stage_text,
             coalesce(date_text, 'No target date change') AS date_text,
             coalesce(amount_text, 'No amount change') AS amount_text,
             day_delta, coalesce(amount_delta, 0) AS amount_delta,
             coalesce(change_label, 'No change') AS change_label
      FROM open_deal_rows LEFT JOIN deal_movement USING (deal_id))
