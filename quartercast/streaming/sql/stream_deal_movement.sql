-- uses: deal_movement
SELECT region_3, change_label, count(*) AS deal_count,
       count(*) FILTER (stage_direction = 1) AS stage_advanced,
       count(*) FILTER (stage_direction = -1) AS stage_regressed,
       count(*) FILTER (date_direction = -1) AS date_pushed,
       coalesce(sum(amount_delta), 0) AS amount_delta
FROM deal_movement JOIN deals USING (deal_id) GROUP BY ALL
