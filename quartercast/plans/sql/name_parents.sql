SELECT DISTINCT account_name, parent_account FROM accounts
WHERE account_name IS NOT NULL AND parent_account IS NOT NULL
