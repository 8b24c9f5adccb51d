WITH states AS @contact_states,
runs AS (
    SELECT contact_id, segment, account_id, opted_in,
           min(snapshot_date) AS valid_from, max(snapshot_date) AS last_listed, count(*) AS n_extracts
    FROM (
        SELECT *, age - row_number() OVER (PARTITION BY contact_id, segment, account_id, opted_in ORDER BY age) AS run
        FROM states
    )
    GROUP BY contact_id, segment, account_id, opted_in, run
)
SELECT contact_id, valid_from, (SELECT min(snapshot_date) FROM states WHERE snapshot_date > last_listed) AS valid_to,
       segment, account_id, opted_in, n_extracts
FROM runs
