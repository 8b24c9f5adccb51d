SELECT DISTINCT interaction_id, contact_id, occurred_at, received_at::DATE AS received_on, activity,
       received_at > occurred_at + INTERVAL 24 HOUR AS is_late
FROM crm_interactions
