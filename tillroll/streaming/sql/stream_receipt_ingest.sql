-- uses: normalize_receipts, explode_items
SELECT
    line_no,
    CASE WHEN normalize_receipts.line_no IS NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
    receipt_id, scanned_date, total_spent,
    coalesce(item_rows, 0) AS item_rows
FROM raw_receipts
LEFT JOIN normalize_receipts USING (line_no)
LEFT JOIN (SELECT line_no, count(*) AS item_rows FROM explode_items GROUP BY ALL) USING (line_no)
