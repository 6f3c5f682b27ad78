-- The open deals as the source has them, with the days to the end of each milestone's month.
SELECT *, (last_day(live_date) - DATE '2026-06-24')::INT AS days_to_live,
       (last_day(onboarding_date) - DATE '2026-06-24')::INT AS days_to_onboarding
FROM deals
WHERE business_unit = 'BU1' AND region_1 = 'WEST' AND is_incremental AND stage <= 5
