-- uses: parent_forecast_rows, captions
WITH labels AS (
  SELECT *
  FROM (SELECT user_id, is_total, [parent_account] AS parent, fq, 'label_' || kind AS label, caption
        FROM (SELECT user_id, is_total, parent_account, fq,
                     COLUMNS('^(target|previous|own_call|best|worst|flat_.*|weighted|model|directs)$')
                       ::DECIMAL(30, 4)
              FROM parent_forecast_rows)
        UNPIVOT INCLUDE NULLS (
          forecast FOR kind IN (own_call, best, worst, flat_t7d, flat_t28d, weighted, model, directs))
        LEFT JOIN captions USING (forecast, target, previous))
  PIVOT (max(caption) FOR label IN (
    'label_own_call', 'label_best', 'label_worst', 'label_flat_t7d', 'label_flat_t28d',
    'label_weighted', 'label_model', 'label_directs'))
)
SELECT user_id, is_total, parent_account, fq, target, actuals, previous, baseline, own_call, best,
       worst, flat_t7d, flat_t28d, weighted, model, directs,
       (target - previous) / nullif(previous, 0) AS target_growth,
       own_call - COLUMNS('^(target)$') AS "gap_to_\1",
       own_call - COLUMNS('^(best|worst|flat_.*|weighted|model|directs)$') AS "gap_to_\1",
       COLUMNS('^(own_call|best|worst|flat_.*|weighted|model|directs)$') - target AS "gap_\1",
       COLUMNS('^(own_call|best|worst|flat_.*|weighted|model|directs)$') - previous AS "delta_\1",
       own_call - directs AS call_minus_directs,
       coalesce(own_call / nullif(target, 0), 0) AS own_call_attainment,
       coalesce((own_call - previous) / nullif(previous, 0), 0) AS own_call_growth,
       coalesce(directs / nullif(target, 0), 0) AS directs_attainment,
       coalesce((directs - previous) / nullif(previous, 0), 0) AS directs_growth,
       COLUMNS('^label_')
FROM (SELECT user_id, is_total, parent_account, [parent_account] AS parent, fq, target, actuals,
             previous, baseline, own_call, best, worst, flat_t7d, flat_t28d, weighted, model, directs
      FROM parent_forecast_rows)
JOIN labels USING (user_id, is_total, parent, fq)
