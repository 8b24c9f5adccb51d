WITH per_channel AS (
    SELECT contact_id, channel, count(DISTINCT interaction_id) AS n_interactions, max(occurred_at) AS last_seen_at
    FROM crm_interactions
    GROUP BY contact_id, channel
)
SELECT contact_id,
       sum(n_interactions) AS n_interactions,
       max(last_seen_at) AS last_seen_at,
       min_by(channel, struct(-n_interactions, channel)) FILTER (WHERE channel IS NOT NULL) AS top_channel
FROM per_channel
GROUP BY contact_id
