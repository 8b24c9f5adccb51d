WITH flagged AS (
    SELECT month, n_interactions, month = min(month) OVER (PARTITION BY contact_id) AS is_new
    FROM contact_months
)
SELECT month,
       count(*) AS n_contacts,
       count_if(is_new) AS n_new_contacts,
       sum(n_interactions) AS n_interactions,
       max(n_interactions) AS max_per_contact
FROM flagged
GROUP BY month
