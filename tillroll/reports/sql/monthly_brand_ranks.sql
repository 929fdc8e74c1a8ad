-- uses: monthly_brand_counts
SELECT
    name AS brand_name, month, receipt_count,
    rank() OVER (PARTITION BY month ORDER BY receipt_count DESC)::INT AS brand_rank
FROM monthly_brand_counts
