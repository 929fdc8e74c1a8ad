WITH listed AS (SELECT user_id FROM app_users WHERE NOT active),
theirs AS (SELECT receipt_id FROM receipts SEMI JOIN listed USING (user_id)),
quoted AS (SELECT '"' || user_id || '"' AS text FROM (FROM listed UNION FROM theirs)),
judged(table_name, goes) AS (
    SELECT 'app_users', user_id IN (FROM listed) FROM app_users
    UNION ALL SELECT 'receipts', user_id IN (FROM listed) FROM receipts
    UNION ALL SELECT 'receipt_items', receipt_id IN (FROM theirs) FROM receipt_items
    UNION ALL
    SELECT 'raw_users', EXISTS (FROM quoted WHERE contains(line_text, text)) FROM raw_users
    UNION ALL
    SELECT 'raw_receipts', EXISTS (FROM quoted WHERE contains(line_text, text)) FROM raw_receipts
)
SELECT
    table_name,
    count(*) AS rows_before,
    count(*) FILTER (goes) AS erased_rows,
    count(*) FILTER (goes IS NOT TRUE) AS rows_after
FROM judged
GROUP BY ALL
