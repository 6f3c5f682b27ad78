-- uses: open_deal_rows, chain_members
SELECT user_id, deal_id, email, account_id, coalesce(monthly_amount, 0) AS monthly_amount
FROM open_deal_rows JOIN chain_members USING (chain)
