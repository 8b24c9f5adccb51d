WITH numbers AS (
    SELECT DISTINCT array_to_string(s[:-2], '/') AS folder,
           try_cast(regexp_extract(s[-1], '\.(\d{1,9})\.parquet$', 1) AS BIGINT) AS i
    FROM @data_files
)
SELECT folder, lag(i, 1, -1) OVER (PARTITION BY folder ORDER BY i) + 1 AS first_missing, i - 1 AS last_missing
FROM numbers
WHERE i IS NOT NULL
QUALIFY first_missing <= last_missing
