-- Receipts with what identifies the paper: its date, its total and its sorted lines.
SELECT *, (purchase_date, total_spent, lines) AS paper
FROM receipts
JOIN (
    SELECT receipt_id, list_sort(list((barcode, final_price, quantity_purchased))) AS lines
    FROM receipt_items
    GROUP BY receipt_id
    HAVING count(*) >= 3
) USING (receipt_id)
WHERE purchase_date IS NOT NULL AND total_spent IS NOT NULL
