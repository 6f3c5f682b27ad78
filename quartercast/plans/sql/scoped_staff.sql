-- uses: current_staff
SELECT * FROM current_staff WHERE business_unit = 'BU1' AND region_1 = 'WEST'
