-- One row per entity, snapshot and column, with the value as text. JSON leaves null fields out.
SELECT DISTINCT 'sellers' AS source, user_id::BIGINT AS entity_id,
       snapshot_date::DATE AS snapshot_date, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (user_id, snapshot_date))))
UNION ALL
SELECT DISTINCT 'accounts', account_id::BIGINT, snapshot_date::DATE, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR
      FROM (SELECT * REPLACE (if(to_json(territory) IS NULL, NULL,
                                 json_merge_patch('{}', to_json(territory))) AS territory)
            FROM accounts))
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (account_id, snapshot_date))))
