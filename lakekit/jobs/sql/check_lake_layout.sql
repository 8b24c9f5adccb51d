SELECT object_key,
       CASE WHEN len(s) NOT IN (6, 7) THEN 'bad_depth'
            WHEN len([n FOR n IN list_concat([s[1]], string_split(s[2], '__'), s[3:5])
                      IF NOT regexp_full_match(n, '[a-z0-9]+(_[a-z0-9]+)*')]) > 0 THEN 'bad_name'
            WHEN len(s) = 7 AND try_cast(regexp_extract(s[6], '^snapshot_date=(\d{4}-\d\d-\d\d)$', 1) AS DATE) IS NULL
                THEN 'bad_folder'
            WHEN regexp_extract(s[-1], '^(.*)\.\d+\.parquet$', 1) <> s[5] THEN 'bad_file'
            WHEN size_bytes <= 0 THEN 'empty_file' END AS problem,
       size_bytes
FROM (SELECT *, string_split(object_key, '/') AS s FROM lake_objects)
WHERE s[-1] <> '_SUCCESS' AND problem IS NOT NULL
