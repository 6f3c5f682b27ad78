-- uses: scoped_staff
SELECT DISTINCT email, name, chain, business_unit, region_1, region_2
FROM scoped_staff WHERE staff_kind = 'sales' AND is_valid_sales_user
