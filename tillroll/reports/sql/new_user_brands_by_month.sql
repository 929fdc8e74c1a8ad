-- uses: purchases
WITH totals AS (
    SELECT
        strftime(first_day, '%Y-%m') AS month,
        name,
        sum(coalesce(amount, 0)) AS spend,
        count(DISTINCT receipt_id) AS transactions
    FROM purchases
    JOIN app_users USING (user_id)
    JOIN (SELECT DISTINCT date_trunc('month', scanned_date)::DATE AS first_day FROM receipts)
        ON created_date BETWEEN first_day - INTERVAL 5 MONTH AND last_day(first_day)
        AND scanned_date <= last_day(first_day)
    GROUP BY ALL
)
SELECT
    month,
    first(name ORDER BY round(spend * 100) DESC, name NULLS FIRST) AS spend_brand,
    first(spend ORDER BY round(spend * 100) DESC, name NULLS FIRST) AS total_spend,
    first(name ORDER BY transactions DESC, name NULLS FIRST) AS txn_brand,
    max(transactions) AS txn_count
FROM totals
GROUP BY month
