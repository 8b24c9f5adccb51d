SELECT interaction_id, contact_id, occurred_at, channel
FROM @timely_interactions c
WHERE activity = 'cart' AND contact_id IS NOT NULL AND NOT EXISTS (
    FROM crm_purchases p
    WHERE p.contact_id = c.contact_id AND purchased_at BETWEEN occurred_at AND occurred_at + INTERVAL 1 HOUR
)
