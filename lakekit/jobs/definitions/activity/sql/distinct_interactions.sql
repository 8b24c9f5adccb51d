SELECT DISTINCT interaction_id, contact_id, occurred_at
FROM crm_interactions
WHERE contact_id IS NOT NULL AND occurred_at IS NOT NULL
