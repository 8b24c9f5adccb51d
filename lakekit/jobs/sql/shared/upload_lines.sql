-- Every non-empty line of every upload; a quoted line break does not end one. Position 0 is the header.
SELECT *,
       [CASE WHEN f LIKE '"%' THEN nullif(replace(f[2:-2], '""', '"'), '') ELSE nullif(f, '') END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
    SELECT upload_id, uploaded_at, dry_run, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS position
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM csv_uploads
    )
)
