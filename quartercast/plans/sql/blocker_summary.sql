-- uses: blocker_ideas
WITH escaped AS (
  SELECT deal_id, blocker_type,
         list_transform([idea.reference, idea.name, issue_id, issue_title, comment],
           lambda text: replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         ) AS part
  FROM blocker_ideas
), entries AS (
  SELECT deal_id, blocker_type, concat_ws(' - ',
    '<a href="https://ideas.example.com/' || part[1] || '" target="_blank">' || part[1] || '</a>',
    nullif(part[2], ''),
    '<a href="https://issues.example.com/' || part[3] || '" target="_blank">' || part[3] || '</a>',
    nullif(part[4], ''),
    nullif(part[5], '')) AS entry
  FROM escaped
)
SELECT deal_id,
       count(*) FILTER (blocker_type = 'Blocked' OR blocker_type IS NULL) AS blocked_count,
       count(*) FILTER (blocker_type = 'Friction') AS friction_count,
       coalesce(string_agg(DISTINCT entry, '. ' ORDER BY entry) FILTER (entry <> ''), '')
         AS blocker_digest
FROM entries GROUP BY deal_id
