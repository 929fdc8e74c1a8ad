-- uses: export_lines, check_constraints, full_refresh_load, stored_row_counts
WITH faults AS (
    SELECT
        table_name,
        (
            SELECT count(*) FROM export_lines
            WHERE doc IS NULL AND source = replace(table_name, 'items', 'receipts')
        ) AS malformed_lines,
        sum(violations)::BIGINT AS violations
    FROM check_constraints
    GROUP BY table_name
)
SELECT
    faults.*,
    sum(malformed_lines + violations) OVER () = 0 AS replaced,
    CASE WHEN replaced THEN loaded_rows ELSE stored_row_counts.row_count END AS row_count
FROM faults
JOIN full_refresh_load USING (table_name)
JOIN stored_row_counts USING (table_name)
