SELECT contact_id, snapshot_date, revision, full_name, email, credit_limit, address.postcode, len(tags)::INT AS n_tags
FROM contact_snapshots
