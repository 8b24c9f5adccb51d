-- The records of the uploads with the right header, typed, and whether each is valid.
WITH lines AS @upload_lines,
typed AS (
    SELECT upload_id, uploaded_at, dry_run, position, fields,
           try_cast(regexp_extract(fields[1], '^-?\d+$') AS BIGINT) AS purchase_id,
           try_cast(regexp_extract(fields[2], '^-?\d+$') AS BIGINT) AS contact_id,
           fields[3] AS store_code,
           try_cast(regexp_extract(fields[4], '^-?\d+(\.\d\d?)?$') AS DECIMAL(12, 2)) AS amount,
           try_strptime(fields[5], '%Y-%m-%d %H:%M:%S') AS purchased_at,
           fields[6] AS note
    FROM lines
    WHERE position > 0 AND upload_id IN (
        SELECT upload_id FROM lines
        WHERE position = 0 AND fields = ['purchase_id', 'contact_id', 'store_code', 'amount', 'purchased_at', 'note']
    )
)
SELECT *,
       len(fields) = 6
           AND (fields[1] IS NULL) = (purchase_id IS NULL)
           AND (fields[2] IS NULL) = (contact_id IS NULL)
           AND (fields[4] IS NULL) = (amount IS NULL)
           AND (fields[5] IS NULL) = (purchased_at IS NULL) AS is_valid
FROM typed
