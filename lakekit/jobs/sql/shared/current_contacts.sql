-- Each contact's last dated row.
SELECT *
FROM contact_snapshots
WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY snapshot_date DESC, revision DESC) = 1
