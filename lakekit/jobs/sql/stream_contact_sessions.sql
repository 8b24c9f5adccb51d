WITH flagged AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM @timely_interactions
    WHERE contact_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY contact_id, channel ORDER BY occurred_at)
)
SELECT contact_id, channel, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS n_interactions
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY contact_id, channel ORDER BY occurred_at) AS session_no FROM flagged)
GROUP BY contact_id, channel, session_no
