-- uses: region_tree
SELECT DISTINCT business_unit FROM region_tree
