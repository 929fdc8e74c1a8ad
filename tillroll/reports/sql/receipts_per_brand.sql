-- uses: purchases
SELECT name, count(DISTINCT receipt_id) AS receipt_count FROM purchases GROUP BY name
