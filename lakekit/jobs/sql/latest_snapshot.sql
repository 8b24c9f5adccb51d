SELECT * EXCLUDE (address, tags)
FROM contact_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM contact_snapshots)
