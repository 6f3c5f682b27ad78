SELECT
  (SELECT max(snapshot_date) FROM sellers) AS sellers_date,
  (SELECT max(snapshot_date) FROM accounts) AS accounts_date,
  (SELECT max(snapshot_date) FROM quotas WHERE grain = 'seller') AS seller_quotas_date,
  (SELECT max(snapshot_date) FROM submissions WHERE grain = 'seller') AS seller_submissions_date,
  (SELECT max(snapshot_date) FROM submissions WHERE grain = 'account') AS account_submissions_date,
  (SELECT max(snapshot_date) FROM model_forecasts) AS model_date,
  (SELECT max(usage_date) FROM usage_daily) AS usage_date,
  (SELECT max(usage_date) FROM feature_daily) AS feature_date
