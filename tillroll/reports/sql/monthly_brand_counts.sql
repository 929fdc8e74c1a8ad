-- uses: purchases
SELECT name, strftime(purchase_date, '%Y-%m') AS month, count(DISTINCT receipt_id) AS receipt_count
FROM purchases
GROUP BY ALL
