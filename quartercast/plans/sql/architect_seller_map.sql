SELECT DISTINCT architect_chain, email, name, quotas.region_2
FROM accounts JOIN quotas ON user_id = owner_id
WHERE architect_chain IS NOT NULL AND grain = 'seller'
  AND quotas.business_unit = 'BU1' AND quotas.region_1 = 'WEST'
