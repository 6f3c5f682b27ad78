-- uses: deal_attribution
SELECT user_id, deal_id, email, coalesce(monthly_amount, 0) AS monthly_amount,
       EXISTS (SELECT 1 FROM deal_attribution AS exact
               WHERE exact.user_id = member.user_id AND exact.deal_id = deal.deal_id) AS is_exact
FROM open_deal_rows AS deal, seller_roster AS member
WHERE email <> '' AND contains(deal.chain, email)
