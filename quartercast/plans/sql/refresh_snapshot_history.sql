-- uses: snapshot_cells
WITH dates AS (
  SELECT source, snapshot_date, lag(snapshot_date) OVER w AS earlier,
         lead(snapshot_date) OVER w AS later
  FROM (SELECT DISTINCT source, snapshot_date FROM snapshot_cells)
  WINDOW w AS (PARTITION BY source ORDER BY snapshot_date)
), compared AS (
  SELECT own.source, own.entity_id, own.snapshot_date, later,
         max(own.cell) FILTER (own.column_name = 'chain') AS chain,
         string_agg(own.column_name, ',' ORDER BY own.column_name)
           FILTER (past.source IS NOT NULL AND own.cell IS DISTINCT FROM past.cell) AS changes,
         CASE WHEN earlier IS NULL THEN 'initial' WHEN count(past.source) = 0 THEN 'joined'
              WHEN changes IS NOT NULL THEN 'changed' END AS opened_by
  FROM snapshot_cells own JOIN dates USING (source, snapshot_date)
  LEFT JOIN snapshot_cells past
    ON past.source = own.source AND past.entity_id = own.entity_id
   AND past.snapshot_date = earlier AND past.column_name = own.column_name
  GROUP BY own.source, own.entity_id, own.snapshot_date, earlier, later
), runs AS (
  SELECT source, entity_id, run, min(snapshot_date) AS valid_from,
         last(later ORDER BY snapshot_date) AS valid_to, max(opened_by) AS opened_by,
         max(changes) AS changed_columns, max(chain) AS chain
  FROM (SELECT *, count(opened_by) OVER (PARTITION BY source, entity_id ORDER BY snapshot_date) AS run
        FROM compared)
  GROUP BY ALL
)
SELECT own.source, own.entity_id, own.valid_from, own.valid_to, own.opened_by,
       CASE WHEN successor.source IS NOT NULL THEN 'changed'
            WHEN own.valid_to IS NOT NULL THEN 'left' END AS closed_by,
       own.changed_columns, own.chain
FROM runs own LEFT JOIN runs successor
  ON successor.source = own.source AND successor.entity_id = own.entity_id
 AND successor.valid_from = own.valid_to
