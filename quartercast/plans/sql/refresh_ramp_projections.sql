-- uses: account_ramp
SELECT user_id, email, fq, is_closed, is_current, days_left,
       sum(COLUMNS('^(incremental|ramp_.*|previous_peak_3m)$'))
FROM account_ramp JOIN seller_roster USING (user_id) JOIN quarter_status USING (fq)
GROUP BY user_id, email, fq, is_closed, is_current, days_left
