SELECT contact_id, snapshot_date, revision, email, segment, opted_in,
       (SELECT min(snapshot_date) FROM contact_snapshots s WHERE s.contact_id = c.contact_id) AS first_listed
FROM @current_contacts c
