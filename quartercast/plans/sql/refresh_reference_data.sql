-- uses: region_tree, sales_directory, field_directory
SELECT list_name, email, name, chain, business_unit, region_1, region_2, region_3
FROM (SELECT DISTINCT 'business_units' AS list_name, business_unit FROM region_tree
      UNION ALL BY NAME SELECT 'region_tree' AS list_name, * FROM region_tree
      UNION ALL BY NAME SELECT 'sales_directory' AS list_name, * FROM sales_directory
      UNION ALL BY NAME SELECT 'field_directory' AS list_name, * FROM field_directory
      UNION ALL BY NAME SELECT 'quarters' AS list_name, printf('FY%d-Q%d', y, q) AS name
                        FROM range(26, 29) AS years(y), range(1, 5) AS quarters(q))
