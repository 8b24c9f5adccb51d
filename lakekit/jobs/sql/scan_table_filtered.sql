SELECT interaction_id, contact_id, occurred_at, received_at, channel, activity
FROM crm_interactions
WHERE received_at >= '2024-10-15' AND received_at < '2024-12-01' AND activity IN ('cart', 'checkout')
