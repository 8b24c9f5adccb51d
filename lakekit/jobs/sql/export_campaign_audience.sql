WITH contacts AS (
    SELECT translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
           contact_id, full_name,
           (SELECT max(occurred_at) FROM crm_interactions i WHERE i.contact_id = c.contact_id AND activity = 'cart')
               AS last_cart_at
    FROM @contact_states c
    WHERE age = 1 AND opted_in AND contains(email, '@')
)
SELECT *
FROM contacts c
WHERE last_cart_at >= '2024-10-01'
    AND NOT EXISTS (FROM crm_purchases p WHERE p.contact_id = c.contact_id AND purchased_at >= last_cart_at)
    AND NOT EXISTS (FROM crm_interactions i WHERE i.contact_id = c.contact_id AND activity = 'unsubscribe')
QUALIFY row_number() OVER (PARTITION BY email ORDER BY contact_id) = 1
