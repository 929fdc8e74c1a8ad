-- uses: receipt_lines
SELECT barcode, receipt_lines.* EXCLUDE (barcode), brand_id, name
FROM receipt_lines
JOIN brands USING (barcode)
