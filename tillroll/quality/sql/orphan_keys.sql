SELECT
    'receipts_users' AS relationship,
    count(user_id) AS orphan_count,
    count(*) - count(user_id) AS null_key_count
FROM receipts ANTI JOIN app_users USING (user_id)
UNION ALL
SELECT 'items_receipts', count(receipt_id), count(*) - count(receipt_id)
FROM receipt_items ANTI JOIN receipts USING (receipt_id)
UNION ALL
SELECT 'items_brands', count(barcode), count(*) - count(barcode)
FROM receipt_items ANTI JOIN brands USING (barcode)
