-- The listing's Parquet files that lie inside a table and are not hidden.
SELECT *, s[1] AS sector, s[2] AS space_name, s[3] AS dataset_name
FROM (SELECT *, string_split(object_key, '/') AS s FROM lake_objects)
WHERE len(s) >= 6 AND object_key LIKE '%.parquet' AND len([x FOR x IN s IF x[1] IN ('', '_', '.')]) = 0
