-- uses: refresh_deal_board
SELECT * FROM refresh_deal_board WHERE email = 'ena.vorlith@example.com' AND region_2 = 'WEST-A'
