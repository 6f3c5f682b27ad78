-- uses: captioned_forecasts
SELECT *
FROM (SELECT * EXCLUDE (caption) FROM captioned_forecasts)
PIVOT (max(growth_caption) FOR label IN (
  'label_own_call', 'label_best', 'label_worst', 'label_flat_t7d', 'label_flat_t28d',
  'label_weighted', 'label_model', 'label_directs'))
