SELECT DISTINCT * FROM accounts WHERE snapshot_date = (SELECT max(snapshot_date) FROM accounts)
