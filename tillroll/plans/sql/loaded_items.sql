-- uses: explode_items, loaded_receipts
SELECT * FROM explode_items
SEMI JOIN loaded_receipts USING (line_no)
WHERE coalesce(length(barcode), 0) <= 100
