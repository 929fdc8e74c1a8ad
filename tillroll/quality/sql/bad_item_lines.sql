SELECT * FROM receipt_items
WHERE coalesce(barcode, '') = '' OR final_price * quantity_purchased IS NULL
