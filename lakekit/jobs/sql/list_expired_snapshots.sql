WITH snapshots AS (
    SELECT array_to_string(s[1:5], '/') AS table_path,
           try_cast(regexp_extract(s[6], '^snapshot_date=(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS snapshot_date,
           count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes
    FROM @data_files
    GROUP BY 1, 2
)
SELECT *, max(snapshot_date) OVER (PARTITION BY table_path) AS newest_date
FROM snapshots
WHERE snapshot_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY table_path ORDER BY snapshot_date DESC) > 3 AND snapshot_date < '2024-10-01'
