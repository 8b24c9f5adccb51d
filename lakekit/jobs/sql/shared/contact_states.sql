-- Each contact's highest revision in each extract. `age` is 1 for the newest extract.
SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age
FROM contact_snapshots
WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id, snapshot_date ORDER BY revision DESC) = 1
