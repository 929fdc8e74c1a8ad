SELECT
    receipt_id,
    count(item_id) AS item_rows,
    coalesce(sum(final_price * quantity_purchased), 0) AS line_total,
    coalesce(sum(quantity_purchased), 0)::BIGINT AS line_quantity,
    CASE
        WHEN item_rows = 0 THEN 'no_items'
        WHEN total_spent IS NULL OR count(final_price * quantity_purchased) < item_rows
            THEN 'unknown'
        WHEN abs(total_spent - line_total) < 0.005 THEN 'match'
        ELSE 'differs'
    END AS total_check,
    CASE
        WHEN item_rows = 0 THEN 'no_items'
        WHEN item_count IS NULL OR count(quantity_purchased) < item_rows THEN 'unknown'
        WHEN item_count = line_quantity THEN 'match'
        ELSE 'differs'
    END AS count_check
FROM receipts
LEFT JOIN receipt_items USING (receipt_id)
GROUP BY receipt_id, total_spent, item_count
