SELECT upload_id, purchase_id, contact_id, store_code, amount, purchased_at, note
FROM @upload_records
WHERE NOT dry_run
QUALIFY bool_and(is_valid) OVER (PARTITION BY upload_id)
