WITH records AS (
    SELECT fields,
           [purchase_id IS NULL, contact_id IS NULL, store_code IS NULL,
            amount IS NULL, purchased_at IS NULL, note IS NULL] AS unread
    FROM @upload_records
)
SELECT column_name,
       count(fields) AS n_records,
       count(*) FILTER (len(fields) <> 6) AS n_ragged,
       count(*) FILTER (len(fields) = 6 AND fields[i] IS NULL) AS n_null,
       count(*) FILTER (len(fields) = 6 AND fields[i] IS NOT NULL AND unread[i]) AS n_bad_type
FROM (VALUES (1, 'purchase_id'), (2, 'contact_id'), (3, 'store_code'), (4, 'amount'), (5, 'purchased_at'), (6, 'note'))
    AS declared(i, column_name)
LEFT JOIN records ON true
GROUP BY column_name
