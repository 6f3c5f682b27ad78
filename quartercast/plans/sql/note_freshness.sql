-- uses: open_deal_rows
WITH texts AS (
  SELECT deal_id, notes,
         regexp_replace(regexp_replace(notes, '^#[^\n]*\n', ''),
                        '(\d)(?:st|nd|rd|th)([^\pL\p{Nd}_]|$)', '\1\2', 'g') AS tidied
  FROM open_deal_rows
), attempts AS (
  -- The spellings by precedence: the order of the year, month and day in each, and its shape.
  SELECT deal_id, [
    ('dBY', regexp_extract(notes, '\[[^\n]*?(\d\d?) ([A-Za-z]+) (\d{4})[^\n]*\]', ['a', 'b', 'c'])),
    ('dbY', regexp_extract(notes, '\[[^\n]*?(\d\d?) ([A-Za-z]{3}) (\d{4})[^\n]*\]',
                          ['a', 'b', 'c'])),
    ('dbY', regexp_extract(notes, '\[[^\n]*?(\d\d?)-([A-Za-z]{3})-(\d{4})[^\n]*\]',
                          ['a', 'b', 'c'])),
    ('Ymd', regexp_extract(tidied, '^(\d{4})-(\d\d?)-(\d\d?)', ['a', 'b', 'c'])),
    ('Ymd', regexp_extract(tidied, '^(\d{4})/(\d\d)/(\d\d)', ['a', 'b', 'c'])),
    ('Ymd', regexp_extract(tidied, '^(\d{4})_(\d\d)_(\d\d)', ['a', 'b', 'c'])),
    ('dmY', regexp_extract(tidied, '^(\d\d)/(\d\d)/(\d{4})', ['a', 'b', 'c'])),
    ('mdY', regexp_extract(tidied, '^(\d\d?)/(\d\d?)/(\d{4})', ['a', 'b', 'c'])),
    ('dmy', regexp_extract(tidied, '^(\d\d?)/(\d\d?)/(\d\d)(\D|$)', ['a', 'b', 'c'])),
    ('mdy', regexp_extract(tidied, '^(\d\d?)/(\d\d?)/(\d\d)(\D|$)', ['a', 'b', 'c'])),
    ('dmY', regexp_extract(tidied, '^(\d\d)-(\d\d)-(\d{4})', ['a', 'b', 'c'])),
    ('Ymd', regexp_extract(tidied, '^(\d{4})(\d\d)(\d\d)([^\pL\p{Nd}_]|$)', ['a', 'b', 'c'])),
    ('ymd', regexp_extract(tidied, '^(\d\d)(\d\d)(\d\d)_', ['a', 'b', 'c'])),
    ('mdY', regexp_extract(tidied, '^(\d\d)\.(\d\d)\.(\d{4})', ['a', 'b', 'c'])),
    ('dmy', regexp_extract(tidied, '^(\d\d)\.(\d\d)\.(\d\d)([^\pL\p{Nd}_]|$)', ['a', 'b', 'c'])),
    ('dBY', regexp_extract(tidied, '^(\d\d?) ([A-Za-z]+) (\d{4})', ['a', 'b', 'c'])),
    ('dbY', regexp_extract(tidied, '^(\d\d?) ([A-Za-z]{3}) (\d{4})', ['a', 'b', 'c'])),
    ('bd', regexp_extract(tidied, '^([A-Za-z]{3}) *- *(\d\d?)()([^\pL\p{Nd}_]|$)',
                          ['a', 'b', 'c'])),
    ('db', regexp_extract(tidied, '^(\d\d?)-([A-Za-z]{3})()([^\pL\p{Nd}_]|$)', ['a', 'b', 'c'])),
    ('dm', regexp_extract(tidied, '^(\d\d?)/(\d\d)()(:|[[:space:]])', ['a', 'b', 'c'])),
    ('md', regexp_extract(tidied, '^(\d\d?)/(\d\d)()(:|[[:space:]])', ['a', 'b', 'c'])),
    ('dmy', regexp_extract(tidied, '^(\d\d?)-(\d\d?)-(\d\d)(\D|$)', ['a', 'b', 'c'])),
    ('bd', regexp_extract(tidied, '^([A-Za-z]{3})[[:space:]]+(\d\d?)()([^\pL\p{Nd}_]|$)',
                          ['a', 'b', 'c'])),
    ('Bd', regexp_extract(tidied, '^([A-Za-z]+)[[:space:]]+(\d\d?)()([^\pL\p{Nd}_]|$)',
                          ['a', 'b', 'c']))
  ] AS tried
  FROM texts
), matches AS (
  SELECT deal_id, precedence, attempt[1] AS parts,
         [attempt[2].a, attempt[2].b, attempt[2].c] AS found
  FROM (SELECT deal_id, unnest(tried) AS attempt, generate_subscripts(tried, 1) AS precedence
        FROM attempts)
), candidates AS (
  SELECT deal_id, precedence,
         coalesce(found[instr(parts, 'Y')], '20' || found[instr(parts, 'y')], '2026') AS y,
         coalesce(try_cast(found[instr(parts, 'm')] AS INT),
                  (SELECT n
                   FROM (SELECT n, lower(monthname(make_date(2000, n, 1))) AS name
                         FROM range(1, 13) AS months(n))
                   WHERE lower(found[instr(parts, 'B')]) = name
                      OR lower(found[instr(parts, 'b')]) = name[:3])) AS m,
         found[instr(parts, 'd')] AS d
  FROM matches
), dates AS (
  SELECT deal_id, precedence, try_cast(nullif(y, '0000') || '-' || m || '-' || d AS DATE) AS day
  FROM candidates
)
SELECT deal_id, first(day ORDER BY precedence) FILTER (day IS NOT NULL) AS last_update,
       coalesce(DATE '2026-06-24' - last_update > 30, true) AS is_stale
FROM dates GROUP BY deal_id
