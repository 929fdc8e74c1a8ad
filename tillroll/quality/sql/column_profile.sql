-- uses: stored_cells
SELECT
    stored_name AS table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (
        CASE WHEN type = 'VARCHAR' THEN value = '' ELSE value IN ('0', '0.0', '-0.0', 'false') END
    ) AS default_count,
    count(DISTINCT CASE WHEN type = 'DOUBLE' AND value = '-0.0' THEN '0.0' ELSE value END)
        AS distinct_count,
    max(length(value)) FILTER (type = 'VARCHAR')::INT AS max_length
FROM stored_cells
GROUP BY stored_name, column_name
