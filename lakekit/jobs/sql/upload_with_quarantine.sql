SELECT upload_id,
       CASE WHEN is_valid THEN 'loaded' WHEN len(fields) <> 6 THEN 'field_count' ELSE 'bad_value' END AS outcome,
       count(*) AS n_records,
       (sum(amount) FILTER (is_valid))::DECIMAL(22, 2) AS total_amount
FROM @upload_records
WHERE NOT dry_run
GROUP BY ALL
UNION ALL
SELECT upload_id, 'bad_header', NULL, NULL
FROM csv_uploads
WHERE NOT dry_run AND upload_id NOT IN (
    SELECT upload_id FROM @upload_lines
    WHERE position = 0 AND fields = ['purchase_id', 'contact_id', 'store_code', 'amount', 'purchased_at', 'note']
)
