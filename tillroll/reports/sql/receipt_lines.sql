SELECT receipt_id, item_id, barcode, final_price, quantity_purchased, user_id, status, purchase_date
FROM receipts
JOIN receipt_items USING (receipt_id)
