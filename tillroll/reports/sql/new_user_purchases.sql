-- uses: purchases
SELECT *
FROM purchases
JOIN app_users USING (user_id)
WHERE created_date >= (SELECT max(scanned_date) - INTERVAL 6 MONTH FROM receipts)
    AND created_date <= (SELECT max(scanned_date) FROM receipts)
