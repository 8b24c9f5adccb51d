SELECT month, store_code, count(*) AS n_entries, sum(points)::BIGINT AS total_points
FROM (
    SELECT regexp_extract(rel_path, 'month=([^/]+)', 1) AS month,
           max(cell) FILTER (column_name = 'store_code') AS store_code,
           (max(cell) FILTER (column_name = 'points'))::BIGINT AS points
    FROM @directory_cells
    WHERE regexp_full_match(rel_path, 'loyalty_points/month=[^/]+/[^/]+') AND position > 0
    GROUP BY rel_path, position
)
GROUP BY ALL
