-- uses: top_brands_by_receipts, monthly_brand_ranking, avg_spend_by_status, items_by_status
-- uses: top_brand_by_spend
SELECT
    check_name,
    CASE WHEN row_count > 0 THEN 'has_rows' ELSE 'empty' END AS outcome,
    row_count,
    NULL::TEXT AS error_text
FROM (
    SELECT 'top_brands_by_receipts', count(*) FROM top_brands_by_receipts
    UNION ALL SELECT 'monthly_brand_ranking', count(*) FROM monthly_brand_ranking
    UNION ALL SELECT 'avg_spend_by_status', count(*) FROM avg_spend_by_status
    UNION ALL SELECT 'items_by_status', count(*) FROM items_by_status
    UNION ALL SELECT 'top_brand_by_spend', count(*) FROM top_brand_by_spend
) AS checks(check_name, row_count)
