SELECT receipt_id, total_spent, printf('$%.2f', total_spent) AS total_text FROM receipts
