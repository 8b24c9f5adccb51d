SELECT upload_id, count(*) AS n_rows, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM @upload_records
WHERE is_valid AND NOT dry_run
GROUP BY upload_id
