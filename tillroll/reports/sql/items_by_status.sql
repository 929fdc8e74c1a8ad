-- uses: reviewed_receipts
SELECT status, sum(quantity_purchased)::BIGINT AS total_items
FROM reviewed_receipts
JOIN receipt_items USING (receipt_id)
GROUP BY status
