-- uses: open_deal_rows
WITH escaped AS (
  SELECT deal_id, request_id,
         list_transform([request_name, request_type, owner_name, status],
           lambda text: replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         ) AS part
  FROM approvals
  WHERE business_unit = 'BU1' AND region_1 = 'WEST'
    AND deal_id IN (SELECT deal_id FROM open_deal_rows)
), entries AS (
  SELECT deal_id, '<a href="https://crm.example.com/requests/' || request_id || '">' || part[1]
           || '</a>: ' || part[2] || ' - ' || part[3] || ' (' || part[4] || ')' AS entry
  FROM escaped
)
SELECT deal_id, coalesce(string_agg(entry, '. ' ORDER BY entry), '') AS approval_digest
FROM entries GROUP BY deal_id
