-- uses: deal_attribution, incremental_ramp, quarter_status
SELECT user_id, incremental_ramp.*, account_id, is_closed, is_current, days_left
FROM deal_attribution JOIN incremental_ramp USING (deal_id) JOIN quarter_status USING (fq)
