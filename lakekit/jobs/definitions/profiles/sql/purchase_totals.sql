SELECT contact_id, count(*) AS n_purchases, sum(amount) AS revenue, max(purchased_at) AS last_purchase_at
FROM crm_purchases
GROUP BY contact_id
