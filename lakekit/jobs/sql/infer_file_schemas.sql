SELECT table_name, column_name,
       CASE WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9]\d{0,17})')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9]\d{0,17})(\.\d+)?')) THEN 'double'
            WHEN bool_and(cell = coalesce(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d'), '')) THEN 'date'
            WHEN bool_and(cell = coalesce(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), ''))
                THEN 'timestamp'
            ELSE 'string' END AS data_type,
       count(DISTINCT rel_path) AS n_files
FROM @directory_cells
GROUP BY table_name, column_name
