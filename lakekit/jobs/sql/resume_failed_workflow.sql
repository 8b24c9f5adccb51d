WITH contact_months AS (
    SELECT contact_id, date_trunc('month', occurred_at)::DATE AS month, count(DISTINCT interaction_id) AS n
    FROM crm_interactions
    WHERE contact_id IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY ALL
)
SELECT month, count(*) AS n_contacts, count(*) FILTER (nth = 1) AS n_new_contacts,
       sum(n)::BIGINT AS n_interactions, max(n) AS max_per_contact
FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY month) AS nth FROM contact_months)
GROUP BY month
