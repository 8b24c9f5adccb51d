WITH headers AS (
    SELECT upload_id, fields = ['purchase_id', 'contact_id', 'store_code', 'amount', 'purchased_at', 'note'] AS is_right
    FROM @upload_lines
    WHERE position = 0
),
counts AS (
    SELECT upload_id, count(*) AS n, count(*) FILTER (NOT is_valid) AS bad,
           min(position) FILTER (NOT is_valid) AS first_bad
    FROM @upload_records
    GROUP BY upload_id
)
SELECT upload_id,
       CASE WHEN is_right IS NULL THEN 'empty' WHEN NOT is_right THEN 'bad_header'
            WHEN bad > 0 THEN 'bad_records' ELSE 'ok' END AS verdict,
       CASE WHEN is_right THEN coalesce(n, 0) END AS n_records,
       CASE WHEN is_right THEN coalesce(bad, 0) END AS n_bad,
       first_bad
FROM csv_uploads
LEFT JOIN headers USING (upload_id)
LEFT JOIN counts USING (upload_id)
