-- uses: incremental_ramp
SELECT *
FROM (SELECT deal_id, lower(replace(fq, '-', '_')) AS cell, incremental FROM incremental_ramp)
PIVOT (sum(incremental) FOR cell IN (
  'fy26_q1', 'fy26_q2', 'fy26_q3', 'fy26_q4', 'fy27_q1', 'fy27_q2', 'fy27_q3', 'fy27_q4'))
