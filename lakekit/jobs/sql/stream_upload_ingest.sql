SELECT purchased_at::DATE AS day, count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM @upload_records
WHERE is_valid AND NOT dry_run
GROUP BY ALL
