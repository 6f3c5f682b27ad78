-- uses: ramp_schedule
SELECT *
FROM (SELECT deal_id, strftime(month_start, 'm_%Y_%m') AS cell, coalesce(ramp, 0) AS ramp
      FROM ramp_schedule)
PIVOT (sum(ramp) FOR cell IN (
  'm_2025_02', 'm_2025_03', 'm_2025_04', 'm_2025_05', 'm_2025_06', 'm_2025_07',
  'm_2025_08', 'm_2025_09', 'm_2025_10', 'm_2025_11', 'm_2025_12', 'm_2026_01',
  'm_2026_02', 'm_2026_03', 'm_2026_04', 'm_2026_05', 'm_2026_06', 'm_2026_07',
  'm_2026_08', 'm_2026_09', 'm_2026_10', 'm_2026_11', 'm_2026_12', 'm_2027_01'))
