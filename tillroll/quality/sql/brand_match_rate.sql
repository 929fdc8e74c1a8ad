SELECT
    scan_month,
    count(*) AS item_rows,
    count(*) FILTER (class = 'missing') AS missing_rows,
    count(*) FILTER (class = 'matched') AS matched_rows,
    count(*) FILTER (class = 'unmatched') AS unmatched_rows,
    matched_rows / item_rows AS match_rate,
    coalesce(sum(amount), 0) AS spend,
    coalesce(sum(amount) FILTER (class = 'matched'), 0) AS matched_spend
FROM (
    SELECT
        strftime(scanned_date, '%Y-%m') AS scan_month,
        final_price * quantity_purchased AS amount,
        CASE
            WHEN coalesce(barcode, '') = '' THEN 'missing'
            WHEN barcode IN (SELECT barcode FROM brands) THEN 'matched'
            ELSE 'unmatched'
        END AS class
    FROM receipt_items
    JOIN receipts USING (receipt_id)
)
GROUP BY scan_month
