-- Interactions, without copies, that were received within a day of when they occurred.
SELECT DISTINCT *
FROM crm_interactions
WHERE occurred_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
