WITH removed AS (
    SELECT contact_id, true AS is_removed FROM @contact_states GROUP BY contact_id HAVING min(age) > 1
),
all_rows AS (
    SELECT 'contact_snapshots' AS table_name, contact_id FROM contact_snapshots
    UNION ALL SELECT 'crm_interactions', contact_id FROM crm_interactions
    UNION ALL SELECT 'crm_purchases', contact_id FROM crm_purchases
    UNION ALL SELECT 'support_tickets', contact_id FROM support_tickets
)
SELECT table_name, count(*) AS rows_before, count(is_removed) AS rows_deleted,
       count(*) FILTER (is_removed IS NULL) AS rows_after,
       count(DISTINCT contact_id) FILTER (is_removed IS NULL) AS contacts_after
FROM all_rows
LEFT JOIN removed USING (contact_id)
GROUP BY table_name
