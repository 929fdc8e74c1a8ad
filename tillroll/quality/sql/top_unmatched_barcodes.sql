SELECT
    barcode,
    count(*) AS item_rows,
    count(DISTINCT receipt_id) AS receipt_count,
    coalesce(sum(final_price * quantity_purchased), 0) AS spend,
    first(description ORDER BY uses DESC, description) FILTER (description <> '') AS top_description
FROM (
    SELECT *, count(*) OVER (PARTITION BY barcode, description) AS uses
    FROM receipt_items
    ANTI JOIN brands USING (barcode)
    WHERE barcode <> ''
)
GROUP BY barcode
ORDER BY item_rows DESC, barcode
LIMIT 100
