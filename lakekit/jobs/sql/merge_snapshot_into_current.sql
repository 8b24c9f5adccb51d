SELECT contact_id, revision, email, segment,
       (SELECT min(snapshot_date) FROM contact_snapshots s WHERE s.contact_id = c.contact_id) AS first_listed,
       snapshot_date AS last_listed,
       (SELECT min(snapshot_date) FROM contact_snapshots s WHERE s.snapshot_date > c.snapshot_date) AS removed_on
FROM @current_contacts c
