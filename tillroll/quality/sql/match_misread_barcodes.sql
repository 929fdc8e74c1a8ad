-- DuckDB counts edits in bytes, so this holds for barcodes in ASCII.
WITH sales AS (
    SELECT
        barcode,
        count(*) AS item_rows,
        coalesce(sum(final_price * quantity_purchased), 0) AS spend
    FROM receipt_items
    WHERE barcode <> ''
    GROUP BY barcode
),
listed AS (
    SELECT DISTINCT barcode AS candidate, coalesce(item_rows, 0) AS sold
    FROM brands LEFT JOIN sales USING (barcode)
    WHERE barcode <> ''
)
SELECT
    barcode,
    count(*) AS candidate_count,
    first(candidate ORDER BY sold DESC, candidate) AS suggested_barcode,
    item_rows,
    spend
FROM (FROM sales ANTI JOIN brands USING (barcode))
JOIN listed ON levenshtein(barcode, candidate) = 1
GROUP BY ALL
