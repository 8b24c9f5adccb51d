WITH dated AS (
    SELECT *, occurred_at::DATE AS day, max(received_at) OVER (PARTITION BY occurred_at::DATE) AS last_arrival
    FROM crm_interactions
    WHERE occurred_at IS NOT NULL
)
SELECT day, channel, count(DISTINCT interaction_id) AS n_interactions, count(DISTINCT contact_id) AS n_contacts,
       CASE WHEN max(last_arrival) >= '2024-12-01' THEN 2 ELSE 1 END AS written_by_run
FROM dated
GROUP BY day, channel
