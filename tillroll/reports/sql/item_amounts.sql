SELECT item_id, receipt_id, final_price * quantity_purchased AS line_amount FROM receipt_items
