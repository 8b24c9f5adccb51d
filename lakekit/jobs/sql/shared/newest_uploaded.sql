-- The record of each purchase that was sent last.
SELECT purchase_id, contact_id, store_code, amount, purchased_at, note
FROM @upload_records
WHERE is_valid AND NOT dry_run AND purchase_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY uploaded_at DESC, upload_id DESC, position DESC) = 1
