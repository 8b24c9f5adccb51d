SELECT purchase_id, amount, count(interaction_id) AS n_clicks,
       last(interaction_id ORDER BY occurred_at, interaction_id) AS interaction_id,
       last(campaign_code ORDER BY occurred_at, c.interaction_id) AS campaign_code
FROM crm_purchases p
LEFT JOIN (SELECT DISTINCT * FROM crm_interactions WHERE activity = 'click' AND campaign_code IS NOT NULL) c
    ON c.contact_id = p.contact_id AND occurred_at BETWEEN purchased_at - INTERVAL 168 HOUR AND purchased_at
GROUP BY purchase_id, amount
