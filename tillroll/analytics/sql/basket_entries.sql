-- uses: purchases
SELECT DISTINCT receipt_id, name FROM purchases WHERE name IS NOT NULL
