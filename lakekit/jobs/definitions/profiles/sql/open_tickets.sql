SELECT contact_id, count(*) AS n_open_tickets
FROM support_tickets
WHERE closed_at IS NULL
GROUP BY contact_id
