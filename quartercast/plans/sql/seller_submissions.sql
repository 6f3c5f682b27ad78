-- uses: seller_roster
-- The members' in-scope submissions. Age 1 is the scope's latest snapshot.
SELECT member.user_id, quarter_end, snapshot_date, age,
       own_call, call_with_actuals, directs, weighted
FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age
      FROM submissions WHERE grain = 'seller' AND business_unit = 'BU1' AND region_1 = 'WEST')
JOIN seller_roster AS member USING (email)
