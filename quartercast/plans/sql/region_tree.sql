-- uses: scoped_staff
SELECT DISTINCT business_unit, region_1, region_2, region_3
FROM scoped_staff WHERE staff_kind = 'sales'
