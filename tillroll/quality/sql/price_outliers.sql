SELECT
    item_id, barcode, final_price,
    median(final_price) OVER (PARTITION BY barcode) AS median_price,
    count(*) OVER (PARTITION BY barcode) AS price_rows
FROM receipt_items
WHERE final_price > 0 AND barcode <> ''
QUALIFY price_rows >= 10
    AND (round(final_price / median_price, 9) > 10 OR round(median_price / final_price, 9) > 10)
