SELECT sector, space_name, dataset_name, count(DISTINCT s[4:5]) AS n_tables, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS n_bytes, max(modified_at) AS last_modified_at
FROM @data_files
WHERE regexp_matches(dataset_name, '[cC][rR][mM]')
GROUP BY ALL
