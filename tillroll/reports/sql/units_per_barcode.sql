SELECT barcode, sum(quantity_purchased)::BIGINT AS total_items FROM receipt_items GROUP BY barcode
