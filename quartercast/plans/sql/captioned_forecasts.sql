-- uses: captions
SELECT view_name, user_id, account_id, fq, 'label_' || kind AS label, caption, growth_caption
FROM (SELECT view_name, user_id, account_id, fq,
             COLUMNS('^(target|previous|own_call|best|worst|flat_.*|weighted|model|directs)$')
               ::DECIMAL(30, 4)
      FROM forecast_views)
UNPIVOT INCLUDE NULLS (
  forecast FOR kind IN (own_call, best, worst, flat_t7d, flat_t28d, weighted, model, directs))
LEFT JOIN captions USING (forecast, target, previous)
