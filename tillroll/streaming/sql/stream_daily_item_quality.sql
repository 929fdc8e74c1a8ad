-- uses: normalize_receipts, explode_items
SELECT
    scanned_date,
    count(DISTINCT line_no) AS receipt_lines,
    count(pos) AS item_rows,
    count(pos) FILTER (coalesce(barcode, '') = '') AS missing_barcodes,
    count(pos) FILTER (description = 'ITEM NOT FOUND') AS not_found_items,
    missing_barcodes * 10 > item_rows AS alert
FROM normalize_receipts
LEFT JOIN explode_items USING (line_no)
GROUP BY scanned_date
