SELECT contact_id, max_by(segment, struct(snapshot_date, revision)) AS segment
FROM contact_snapshots
WHERE snapshot_date IS NOT NULL
GROUP BY contact_id
