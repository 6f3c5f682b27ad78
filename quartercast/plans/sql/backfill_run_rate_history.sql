-- uses: quarter_status, chain_members, current_usage
WITH reports AS (
  SELECT report_date, fq, quarter_start, quarter_end, days_in_quarter, is_closed,
         (SELECT max(usage_date) FROM usage_daily WHERE loaded_at::DATE <= report_date) AS cutoff
  FROM (SELECT DATE '2025-02-07' + 7 * week::INT AS report_date FROM range(72) AS weeks(week))
  JOIN quarter_status ON report_date BETWEEN quarter_start AND quarter_end
), known AS (
  SELECT reports.*, usage_date BETWEEN quarter_start AND quarter_end AS in_quarter, usage_date,
         amount, t7d, chain, business_unit, region_1
  FROM reports, usage_daily
  WHERE loaded_at::DATE <= report_date AND (in_quarter OR usage_date = cutoff)
  QUALIFY row_number() OVER (PARTITION BY report_date, account_id, usage_date
                             ORDER BY loaded_at DESC) = 1
), projections AS (
  SELECT user_id, report_date, fq, cutoff, is_closed,
         greatest(0, least(days_in_quarter, quarter_end - cutoff))::INT AS days_left,
         coalesce(sum(amount) FILTER (in_quarter), 0) AS actuals,
         coalesce(sum(t7d) FILTER (usage_date = cutoff), 0) AS t7d
  FROM known JOIN chain_members USING (chain)
  WHERE business_unit = 'BU1' AND region_1 = 'WEST'
  GROUP BY ALL HAVING bool_or(in_quarter)
), finals AS (
  SELECT user_id, fq, sum(amount) AS total
  FROM current_usage JOIN chain_members USING (chain)
  JOIN quarter_status ON usage_date BETWEEN quarter_start AND quarter_end
  WHERE business_unit = 'BU1' AND region_1 = 'WEST'
  GROUP BY ALL
)
SELECT projections.* EXCLUDE (is_closed), actuals + t7d * days_left AS projection,
       if(is_closed, coalesce(total, 0), NULL) AS final_actuals,
       (projection - final_actuals) / nullif(final_actuals, 0) AS projection_error
FROM projections LEFT JOIN finals USING (user_id, fq)
