-- uses: open_deal_rows
SELECT deal_id,
  nullif(trim(regexp_extract(notes,
    '(?s)\[Risk Mitigation\](.*?)(\r?\n[[:space:]]*\n|\r?\n\z|\z)', 1), ' '), '')
    AS mitigation_plan,
  nullif(trim(regexp_extract(notes,
    '(?s)\[Acceleration\](.*?)(\r?\n[[:space:]]*\n|\r?\n\z|\z)', 1), ' '), '')
    AS acceleration_plan,
  coalesce(mitigation_plan, acceleration_plan) AS manager_note,
  contains(notes, '#keytechwin') AS is_key_win,
  try_strptime(regexp_extract(notes,
    '#planned_tech_win_date[[:space:]]+(\d\d?-[A-Z]{3}-\d{4})', 1), '%d-%b-%Y')::DATE
    AS planned_win_date
FROM open_deal_rows
