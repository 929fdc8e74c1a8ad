-- uses: reviewed_receipts
SELECT status, avg(total_spent) AS avg_spend FROM reviewed_receipts GROUP BY status
