-- uses: new_user_purchases
SELECT name, count(DISTINCT receipt_id) AS txn_count
FROM new_user_purchases
GROUP BY name
ORDER BY txn_count DESC, name NULLS FIRST
LIMIT 1
