WITH steps AS (
    SELECT contact_id, occurred_at::DATE AS day, activity, occurred_at FROM crm_interactions
    WHERE contact_id IS NOT NULL AND occurred_at IS NOT NULL
),
viewed AS (SELECT contact_id, day, min(occurred_at) AS viewed_at FROM steps WHERE activity = 'view' GROUP BY ALL),
carted AS (
    SELECT contact_id, day, min(occurred_at) AS carted_at FROM steps JOIN viewed USING (contact_id, day)
    WHERE activity = 'cart' AND occurred_at > viewed_at GROUP BY ALL
),
paid AS (
    SELECT contact_id, day, min(occurred_at) AS paid_at FROM steps JOIN carted USING (contact_id, day)
    WHERE activity = 'checkout' AND occurred_at > carted_at GROUP BY ALL
)
SELECT day, count(*) AS n_viewed, count(carted_at) AS n_carted, count(paid_at) AS n_checked_out
FROM viewed
LEFT JOIN carted USING (contact_id, day)
LEFT JOIN paid USING (contact_id, day)
GROUP BY day
