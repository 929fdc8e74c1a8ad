-- uses: normalize_receipts
SELECT * FROM normalize_receipts
WHERE receipt_id IS NOT NULL AND greatest(length(receipt_id), length(user_id), length(status)) <= 50
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY line_no) = 1
