WITH RECURSIVE keys AS (
    SELECT contact_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM contact_snapshots WHERE contains(email, '@')
    UNION
    SELECT contact_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM contact_snapshots WHERE len(digits) >= 7
),
links AS (SELECT DISTINCT a.contact_id AS one, b.contact_id AS other FROM keys a JOIN keys b USING (key)),
reached AS (
    SELECT DISTINCT contact_id, contact_id AS origin FROM contact_snapshots
    UNION
    SELECT other, origin FROM reached JOIN links ON one = contact_id WHERE origin < other
)
SELECT contact_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS n_contacts
FROM reached
GROUP BY contact_id
