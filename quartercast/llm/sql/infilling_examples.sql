WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           list_transform([1, 9, 17, 25],
               lambda i: ('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(body, 1, low) AS head,
           '<M>' || substr(body, low + 1, high - low) AS middle,
           '<S>' || substr(body, high + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle
                        WHEN 'spm' THEN tail || head || middle ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
