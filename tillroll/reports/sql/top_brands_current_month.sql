-- uses: scan_month_league_table
SELECT brand_name AS name, receipt_count
FROM scan_month_league_table
WHERE month = (SELECT strftime(max(scanned_date), '%Y-%m') FROM receipts)
ORDER BY receipt_count DESC, name NULLS FIRST
LIMIT 5
