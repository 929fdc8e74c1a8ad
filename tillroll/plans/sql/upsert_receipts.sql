-- uses: merged_receipts, merged_items
SELECT
    receipt_id, change_type, status, modify_date, total_spent,
    count(item_id) AS item_rows,
    coalesce(sum(quantity_purchased), 0)::BIGINT AS total_quantity
FROM merged_receipts
LEFT JOIN merged_items USING (receipt_id)
GROUP BY ALL
