-- uses: first_receipt_lines, explode_items
WITH added AS (
    FROM first_receipt_lines ANTI JOIN receipts USING (receipt_id) WHERE receipt_id IS NOT NULL
)
SELECT
    strftime(scanned_date, '%Y-%m') AS scan_month,
    count(DISTINCT receipt_id) AS receipt_count,
    count(DISTINCT receipt_id) FILTER (is_added) AS appended_receipts,
    count(item_id) AS item_rows
FROM (
    SELECT receipt_id, scanned_date, false AS is_added FROM receipts
    UNION ALL SELECT receipt_id, scanned_date, true FROM added
)
LEFT JOIN (
    SELECT receipt_id, item_id FROM receipt_items
    UNION ALL SELECT receipt_id, item_id FROM explode_items SEMI JOIN added USING (line_no)
) USING (receipt_id)
GROUP BY ALL
