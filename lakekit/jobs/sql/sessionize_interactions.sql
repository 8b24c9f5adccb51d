WITH flagged AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM crm_interactions WHERE contact_id IS NOT NULL AND occurred_at IS NOT NULL)
    WINDOW in_time AS (PARTITION BY contact_id ORDER BY occurred_at, interaction_id)
)
SELECT contact_id, session_no, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS n_interactions,
       first(activity ORDER BY occurred_at, interaction_id) AS first_activity,
       last(activity ORDER BY occurred_at, interaction_id) AS last_activity
FROM (
    SELECT *,
           (sum(opens::INT) OVER (PARTITION BY contact_id ORDER BY occurred_at, interaction_id))::BIGINT AS session_no
    FROM flagged
)
GROUP BY contact_id, session_no
