WITH cells AS @directory_cells,
sizes AS (
    SELECT table_name, count(DISTINCT (rel_path, position)) FILTER (position > 0) AS n_rows
    FROM cells
    GROUP BY table_name
)
SELECT table_name, column_name, n_rows, count(cell) AS n_filled, count(DISTINCT cell) AS n_distinct
FROM cells
JOIN sizes USING (table_name)
GROUP BY ALL
