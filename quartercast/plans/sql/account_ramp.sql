-- uses: seller_monthly_ramp
SELECT user_id, account_id, fq, sum(incremental) AS incremental, sum(COLUMNS('^ramp_')),
       coalesce(sum(previous_peak), 0) AS previous_peak_3m
FROM seller_monthly_ramp GROUP BY user_id, account_id, fq
