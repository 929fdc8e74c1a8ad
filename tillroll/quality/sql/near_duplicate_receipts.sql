WITH sets AS (
    SELECT receipt_id, user_id, purchase_date, list(DISTINCT barcode) AS barcodes
    FROM receipts
    JOIN receipt_items USING (receipt_id)
    WHERE barcode <> ''
    GROUP BY ALL
    HAVING len(barcodes) >= 5
)
SELECT
    a.receipt_id AS receipt_a,
    b.receipt_id AS receipt_b,
    len(list_intersect(a.barcodes, b.barcodes))::INT AS shared_barcodes,
    shared_barcodes / (len(a.barcodes) + len(b.barcodes) - shared_barcodes) AS similarity,
    coalesce(a.user_id = b.user_id, false) AS same_user
FROM sets AS a
JOIN sets AS b ON a.purchase_date = b.purchase_date AND a.receipt_id < b.receipt_id
WHERE similarity >= 0.8
