-- Every value of the four tables as text, with the type of its column.
SELECT table_name, stored_name, column_name, cell.type AS type, cell.text AS value
FROM (
    SELECT 'users' AS table_name, 'app_users' AS stored_name, *
    FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::TEXT} FROM app_users)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'brands', 'brands', *
    FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::TEXT} FROM brands)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'receipts', 'receipts', *
    FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::TEXT} FROM receipts)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'items', 'receipt_items', *
    FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::TEXT} FROM receipt_items)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
