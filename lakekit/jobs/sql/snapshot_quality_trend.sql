WITH per_contact AS (
    SELECT snapshot_date, contact_id, count(*) AS n, count(DISTINCT revision) AS n_revisions,
           arg_max(coalesce(email, ''), revision) AS email
    FROM contact_snapshots
    GROUP BY ALL
)
SELECT snapshot_date, sum(n)::BIGINT AS n_rows, count(*) AS n_contacts, sum(n - n_revisions)::BIGINT AS n_copies,
       count(*) FILTER (n_revisions > 1) AS n_conflicts,
       count(*) FILTER (NOT contains(email, '@')) AS n_no_email,
       CASE WHEN snapshot_date IS NOT NULL
            THEN count(*) / lag(count(*)) OVER (ORDER BY snapshot_date NULLS LAST) - 1 END AS growth
FROM per_contact
GROUP BY snapshot_date
