-- uses: reviewed_receipts
SELECT user_id, status, avg(total_spent) AS avg_spend FROM reviewed_receipts GROUP BY ALL
