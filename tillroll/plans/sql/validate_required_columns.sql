-- uses: stored_cells
SELECT table_name, column_name, true AS present, count(value) AS filled_rows
FROM stored_cells
GROUP BY ALL
