SELECT purchase_id, p.contact_id, purchased_at, snapshot_date, segment, account_id
FROM crm_purchases p
LEFT JOIN contact_snapshots s ON s.contact_id = p.contact_id AND snapshot_date < purchased_at::DATE
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY snapshot_date DESC, revision DESC) = 1
