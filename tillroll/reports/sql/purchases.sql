-- Each item of a stored receipt, once per catalog entry with its barcode.
SELECT *, final_price * quantity_purchased AS amount
FROM receipts
JOIN receipt_items USING (receipt_id)
JOIN brands USING (barcode)
