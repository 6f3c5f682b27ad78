-- uses: deal_attribution, ramp_schedule, seller_targets, seller_calls, seller_actuals
-- uses: quarter_status
WITH planned AS (
  SELECT user_id, fq, is_closed, target, own_call, realised,
         if(is_closed, coalesce(actuals, own_call), NULL) AS closed_value,
         if(is_closed, 0, actuals + t7d * days_left * 1.05) AS open_projection, quarter_start
  FROM (SELECT user_id, fq, sum(realised) AS realised
        FROM deal_attribution JOIN ramp_schedule USING (deal_id) GROUP BY ALL)
  JOIN quarter_status USING (fq)
  JOIN seller_targets USING (user_id, fiscal_year, fiscal_quarter)
  JOIN seller_calls USING (user_id, quarter_end)
  LEFT JOIN seller_actuals USING (user_id, quarter_start)
)
SELECT this.* EXCLUDE (quarter_start),
       (date_diff('month', closed.quarter_start, this.quarter_start) // 3)::INT
         AS quarters_since_closed,
       if(closed.fq IS NULL, 0, closed.closed_value * power(1.05, quarters_since_closed))
         AS organic_value
FROM planned AS this
ASOF LEFT JOIN (SELECT * FROM planned WHERE is_closed) AS closed
  ON closed.user_id = this.user_id AND closed.quarter_start < this.quarter_start
