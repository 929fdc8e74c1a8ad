-- uses: validate_required_columns, validate_report_queries
SELECT
    table_name || '.' || column_name AS check_name,
    'column' AS kind,
    'present' AS outcome,
    NULL::BIGINT AS row_count
FROM validate_required_columns
UNION ALL
SELECT check_name, 'query', outcome, row_count FROM validate_report_queries
