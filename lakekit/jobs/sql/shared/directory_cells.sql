-- Every field of every data file with its column's name. Position 0 is the header.
WITH files AS (
    SELECT rel_path,
           CASE WHEN rel_path LIKE '%/%' THEN split_part(rel_path, '/', 1) ELSE rel_path[:-5] END AS table_name,
           regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM dataset_files
    WHERE rel_path LIKE '%.csv' AND NOT regexp_matches(rel_path, '(^|/)[_.]')
),
records AS (
    SELECT rel_path, table_name, generate_subscripts(lines, 1) - 1 AS position,
           regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM files
),
cells AS (
    SELECT * EXCLUDE (f), CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END AS text
    FROM (SELECT *, generate_subscripts(fields, 1) AS place, unnest(fields) AS f FROM records)
)
SELECT c.rel_path, c.table_name, c.position, h.text AS column_name,
       CASE WHEN c.position > 0 THEN nullif(c.text, '') END AS cell
FROM cells c
JOIN cells h ON h.rel_path = c.rel_path AND h.place = c.place AND h.position = 0
