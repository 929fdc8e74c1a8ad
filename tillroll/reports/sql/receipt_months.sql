SELECT
    receipt_id,
    strftime(purchase_date, '%Y-%m') AS purchase_month,
    strftime(scanned_date, '%Y-%m') AS scan_month
FROM receipts
