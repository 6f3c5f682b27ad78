-- uses: seller_roster
-- Every chain in the sources, with each member whom it names.
SELECT chains.chain, member.user_id, member.email
FROM (SELECT chain,
             list_transform(string_split(chain, ','), lambda entry: trim(entry, ' ')) AS entries
      FROM (SELECT chain FROM sellers UNION SELECT chain FROM accounts
            UNION SELECT chain FROM deals UNION SELECT chain FROM model_forecasts
            UNION SELECT chain FROM usage_daily UNION SELECT chain FROM usage_quarterly)) AS chains,
     seller_roster AS member
WHERE member.email <> '' AND list_contains(entries, member.email)
