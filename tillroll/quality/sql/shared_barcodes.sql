SELECT
    barcode, entry_count, name_count,
    count(item_id) AS item_rows,
    coalesce(sum(final_price * quantity_purchased), 0) AS spend,
    spend * (entry_count - 1) AS overcounted_spend
FROM (
    SELECT barcode, count(*) AS entry_count, count(DISTINCT name) AS name_count
    FROM brands
    WHERE barcode IS NOT NULL
    GROUP BY barcode
    HAVING count(*) > 1
)
LEFT JOIN receipt_items USING (barcode)
GROUP BY barcode, entry_count, name_count
