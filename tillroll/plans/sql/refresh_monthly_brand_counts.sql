-- uses: purchases, merged_receipts, merged_items
SELECT
    strftime(purchase_date, '%Y-%m') AS month,
    name AS brand_name,
    count(DISTINCT receipt_id) FILTER (NOT is_merged) AS count_before,
    count(DISTINCT receipt_id) FILTER (is_merged) AS count_after
FROM (
    SELECT purchase_date, name, receipt_id, false AS is_merged FROM purchases
    UNION ALL
    SELECT purchase_date, name, receipt_id, true
    FROM merged_receipts JOIN merged_items USING (receipt_id) JOIN brands USING (barcode)
)
GROUP BY ALL
