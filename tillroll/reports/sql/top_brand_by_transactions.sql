-- uses: purchases
SELECT name, count(DISTINCT receipt_id) AS txn_count
FROM purchases
JOIN app_users USING (user_id)
GROUP BY name
ORDER BY txn_count DESC, name NULLS FIRST
LIMIT 1
