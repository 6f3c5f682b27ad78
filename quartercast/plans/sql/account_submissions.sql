SELECT * FROM submissions
WHERE grain = 'account'
  AND snapshot_date = (SELECT max(snapshot_date) FROM submissions WHERE grain = 'account')
