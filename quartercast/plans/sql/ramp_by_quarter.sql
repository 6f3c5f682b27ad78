-- uses: ramp_schedule
SELECT deal_id, fq, sum(ramp) AS ramp, sum(realised) AS realised,
       lag(max(ramp)) OVER (PARTITION BY deal_id ORDER BY fq) AS previous_peak
FROM ramp_schedule GROUP BY deal_id, fq
