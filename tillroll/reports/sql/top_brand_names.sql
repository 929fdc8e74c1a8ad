-- uses: top_brands_by_receipts
SELECT name FROM top_brands_by_receipts
