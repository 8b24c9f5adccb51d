SELECT contact_id,
       segment,
       coalesce(n_purchases, 0) AS n_purchases,
       CAST(coalesce(revenue, 0) AS DECIMAL(22, 2)) AS revenue,
       last_purchase_at,
       coalesce(n_interactions, 0) AS n_interactions,
       last_seen_at,
       top_channel,
       coalesce(n_open_tickets, 0) AS n_open_tickets
FROM current_contacts
LEFT JOIN purchase_totals USING (contact_id)
LEFT JOIN interaction_totals USING (contact_id)
LEFT JOIN open_tickets USING (contact_id)
