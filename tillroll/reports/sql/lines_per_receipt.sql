SELECT receipt_id, count(*) AS item_rows FROM receipt_items GROUP BY receipt_id
