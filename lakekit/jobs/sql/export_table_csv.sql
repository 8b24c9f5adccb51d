SELECT ticket_id, contact_id, opened_at, closed_at,
       nullif(subject, '') AS subject, nullif(body, '') AS body, nullif(queue_name, '') AS queue_name
FROM support_tickets
