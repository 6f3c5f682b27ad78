-- One row per in-scope blocker and idea, or one without an idea.
SELECT *, unnest(CASE WHEN len(ideas) > 0 THEN ideas ELSE [NULL] END) AS idea
FROM blockers WHERE business_unit = 'BU1' AND region_1 = 'WEST'
