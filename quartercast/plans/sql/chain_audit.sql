-- uses: current_staff
WITH RECURSIVE walk AS (
  SELECT user_id, email, manager_id, [user_id] AS visited FROM current_staff
  UNION ALL
  SELECT walk.user_id, manager.email, manager.manager_id, list_append(visited, manager.user_id)
  FROM walk JOIN current_staff AS manager ON manager.user_id = walk.manager_id
  WHERE NOT list_contains(visited, manager.user_id)
), expected AS (
  SELECT user_id, email AS address, min(len(visited) - 1)::INT AS steps_up
  FROM walk WHERE email <> '' GROUP BY ALL
), stored AS (
  SELECT DISTINCT user_id, trim(entry, ' ') AS address, true AS is_stored
  FROM (SELECT user_id, unnest(string_split(chain, ',')) AS entry FROM current_staff)
  WHERE address <> ''
)
SELECT user_id, address, if(is_stored, 'extra', 'missing') AS finding, steps_up
FROM expected FULL JOIN stored USING (user_id, address)
WHERE steps_up IS NULL OR is_stored IS NULL
