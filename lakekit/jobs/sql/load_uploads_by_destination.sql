SELECT destination, upload_id, purchase_id, contact_id, store_code, amount, purchased_at, note
FROM @upload_records
JOIN @routed_uploads USING (upload_id)
WHERE is_valid AND status = 'stored'
