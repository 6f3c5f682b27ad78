-- uses: ramp_by_quarter
SELECT deal_id, month_start, fq, months.ramp, previous_peak,
       greatest(previous_peak, baseline) AS quarter_baseline,
       greatest(months.ramp - quarter_baseline, 0) AS incremental,
       if(fq >= 'FY27-Q2' AND health = 'Green', incremental, 0) AS ramp_green,
       if(fq >= 'FY27-Q2' AND health = 'Yellow', incremental, 0) AS ramp_yellow,
       if(fq >= 'FY27-Q2' AND health = 'Red', incremental, 0) AS ramp_red,
       if(fq >= 'FY27-Q2' AND (health IS NULL OR health = 'Unknown'), incremental, 0)
         AS ramp_unknown
FROM ramp_schedule AS months JOIN ramp_by_quarter USING (deal_id, fq) JOIN deals USING (deal_id)
