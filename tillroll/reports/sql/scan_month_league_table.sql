-- uses: purchases
SELECT *, rank() OVER (PARTITION BY month ORDER BY receipt_count DESC)::INT AS brand_rank
FROM (
    SELECT
        name AS brand_name,
        strftime(scanned_date, '%Y-%m') AS month,
        count(DISTINCT receipt_id) AS receipt_count
    FROM purchases
    GROUP BY ALL
)
