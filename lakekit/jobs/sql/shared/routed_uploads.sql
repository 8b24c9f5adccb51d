-- Where each upload is meant to go, and what becomes of it.
WITH named AS (
    SELECT *,
           CASE WHEN coalesce(len(default_space), 0) = 0
                    THEN list_concat(['users', user_name], coalesce(group_names, []))
                WHEN len(group_names) > 0 THEN group_names
                ELSE default_space END AS space,
           [dataset_name, coalesce(zone_name, 'default'),
            coalesce(table_name, regexp_replace(file_name, '\.[^.]*$', ''))]
               AS below
    FROM csv_uploads
),
checked AS (
    SELECT *,
           len([n FOR n IN list_concat(space, below)
                IF n IS NULL OR NOT regexp_full_match(n, '[a-z0-9]+(_[a-z0-9]+)*')]) = 0 AS is_valid
    FROM named
)
SELECT upload_id,
       CASE WHEN is_valid THEN array_to_string(space, '__') || '/' || array_to_string(below, '/') END AS destination,
       CASE WHEN NOT is_valid THEN 'refused' WHEN dry_run THEN 'dry_run' ELSE 'stored' END AS status,
       CASE WHEN is_valid AND NOT dry_run THEN strlen(file_text) END AS n_bytes
FROM checked
