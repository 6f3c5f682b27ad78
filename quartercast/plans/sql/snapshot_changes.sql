-- uses: snapshot_cells
WITH aged AS (
  SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY snapshot_date DESC) AS age
  FROM snapshot_cells
)
SELECT source, entity_id, if(min(age) = 1, 'joined', 'left') AS change,
       NULL::VARCHAR AS column_name, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM aged WHERE age <= 2 GROUP BY source, entity_id HAVING min(age) = max(age)
UNION ALL
SELECT source, entity_id, 'changed', column_name, past.cell, own.cell
FROM aged own JOIN aged past USING (source, entity_id, column_name)
WHERE own.age = 1 AND past.age = 2 AND own.cell IS DISTINCT FROM past.cell
