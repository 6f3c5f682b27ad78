-- uses: scoped_staff
SELECT user_id, email, name, is_account_exec,
       CASE level WHEN 7 THEN 'AE' WHEN 6 THEN 'BU+3 Lead' WHEN 5 THEN 'BU+2 Lead'
                  WHEN 4 THEN 'BU+1 Lead' END AS sales_level,
       lead_1_name, lead_2_name, lead_3_name, lead_1_email, lead_2_email, lead_3_email,
       chain, business_unit, region_1, region_2, region_3
FROM scoped_staff
WHERE staff_kind = 'sales' AND is_active
