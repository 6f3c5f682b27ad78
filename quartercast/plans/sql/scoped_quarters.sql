SELECT * FROM usage_quarterly WHERE business_unit = 'BU1' AND region_1 = 'WEST'
