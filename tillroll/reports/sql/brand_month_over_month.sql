-- uses: scan_month_league_table
SELECT
    latest.brand_name AS name,
    latest.receipt_count,
    latest.brand_rank,
    earlier.receipt_count AS prev_count,
    earlier.brand_rank AS prev_rank
FROM scan_month_league_table AS latest
LEFT JOIN (
    FROM scan_month_league_table
    WHERE month = (SELECT strftime(max(scanned_date) - INTERVAL 1 MONTH, '%Y-%m') FROM receipts)
) AS earlier ON latest.brand_name IS NOT DISTINCT FROM earlier.brand_name
WHERE latest.month = (SELECT strftime(max(scanned_date), '%Y-%m') FROM receipts)
ORDER BY latest.receipt_count DESC, name NULLS FIRST
LIMIT 5
