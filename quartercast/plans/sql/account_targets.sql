-- uses: account_quotas, current_accounts, seller_roster
SELECT account_id, fiscal_year, fiscal_quarter, user_id, member.region_2, member.region_3, target
FROM account_quotas
JOIN current_accounts USING (account_id)
JOIN seller_roster AS member ON user_id = owner_id
