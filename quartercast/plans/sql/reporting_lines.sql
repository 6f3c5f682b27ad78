-- uses: chain_members
SELECT viewer.user_id AS viewer_id, person.user_id, viewer.email AS viewer_email,
       person.email, name, sales_level
FROM seller_roster AS person JOIN chain_members AS viewer USING (chain)
