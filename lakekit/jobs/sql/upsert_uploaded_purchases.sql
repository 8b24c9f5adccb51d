WITH sent AS @newest_uploaded
SELECT s.*,
       CASE WHEN p.purchase_id IS NULL THEN 'inserted'
            WHEN (s.contact_id, s.store_code, s.amount, s.purchased_at, s.note)
                IS DISTINCT FROM (p.contact_id, p.store_code, p.amount, p.purchased_at, p.note) THEN 'updated'
            ELSE 'kept' END AS change
FROM sent s
LEFT JOIN crm_purchases p ON p.purchase_id = s.purchase_id
UNION ALL
SELECT purchase_id, contact_id, store_code, amount, purchased_at, note, 'kept'
FROM crm_purchases
WHERE purchase_id NOT IN (SELECT purchase_id FROM sent)
