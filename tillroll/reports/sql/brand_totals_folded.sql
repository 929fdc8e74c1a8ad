SELECT
    lower(rtrim(name, ' ')) AS name_key,
    count(DISTINCT receipt_id) AS receipt_count,
    sum(final_price * quantity_purchased) AS total_spend,
    count(DISTINCT name) AS spellings
FROM receipts
JOIN receipt_items AS items USING (receipt_id)
JOIN brands ON lower(rtrim(items.barcode, ' ')) = lower(rtrim(brands.barcode, ' '))
GROUP BY ALL
