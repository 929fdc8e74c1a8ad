WITH categories AS (
    SELECT barcode, first(category ORDER BY brand_id) AS category FROM brands GROUP BY barcode
),
prices AS (
    SELECT category, barcode, date_trunc('month', scanned_date) AS day, median(final_price) AS price
    FROM receipt_items JOIN receipts USING (receipt_id) JOIN categories USING (barcode)
    WHERE final_price > 0 AND scanned_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT
        now.category,
        strftime(now.day, '%Y-%m') AS month,
        count(*) AS priced_barcodes,
        count(earlier.price) AS matched_barcodes,
        geomean(now.price / earlier.price) AS price_ratio
    FROM prices AS now
    LEFT JOIN prices AS earlier
        ON earlier.barcode = now.barcode AND earlier.day = now.day - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT
    *,
    100 * product(coalesce(price_ratio, 1)) OVER (PARTITION BY category ORDER BY month)
        AS price_index
FROM months
