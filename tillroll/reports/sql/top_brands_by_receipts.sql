-- uses: receipts_per_brand
SELECT * FROM receipts_per_brand ORDER BY receipt_count DESC, name NULLS FIRST LIMIT 5
