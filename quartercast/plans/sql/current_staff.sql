SELECT DISTINCT * FROM sellers WHERE snapshot_date = (SELECT max(snapshot_date) FROM sellers)
