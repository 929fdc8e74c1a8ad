-- uses: normalize_receipts
SELECT * FROM normalize_receipts
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY line_no) = 1
