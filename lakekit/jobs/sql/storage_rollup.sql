SELECT (3 - grouping(sector) - grouping(space_name) - grouping(dataset_name))::INT AS depth,
       sector, space_name, dataset_name, count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes,
       count(*) FILTER (size_bytes < 8388608) AS n_small_files,
       coalesce(sum(size_bytes) FILTER (content_hash IS NOT NULL AND nth > 1), 0)::BIGINT AS copy_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY content_hash, size_bytes ORDER BY modified_at, object_key) AS nth
    FROM @data_files
)
GROUP BY ROLLUP (sector, space_name, dataset_name)
