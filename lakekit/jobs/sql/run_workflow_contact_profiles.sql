SELECT contact_id, segment, bought.*, seen.*,
       (
           SELECT channel FROM crm_interactions i WHERE i.contact_id = c.contact_id AND channel IS NOT NULL
           GROUP BY channel ORDER BY count(DISTINCT interaction_id) DESC, channel LIMIT 1
       ) AS top_channel,
       (SELECT count(*) - count(closed_at) FROM support_tickets t WHERE t.contact_id = c.contact_id) AS n_open_tickets
FROM @current_contacts c,
LATERAL (
    SELECT count(*) AS n_purchases, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
           max(purchased_at) AS last_purchase_at
    FROM crm_purchases p
    WHERE p.contact_id = c.contact_id
) bought,
LATERAL (
    SELECT count(DISTINCT interaction_id) AS n_interactions, max(occurred_at) AS last_seen_at
    FROM crm_interactions i
    WHERE i.contact_id = c.contact_id
) seen
