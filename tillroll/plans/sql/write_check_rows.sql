-- uses: top_brands_by_receipts, monthly_brand_ranking, avg_spend_by_status, items_by_status
-- uses: top_brand_by_spend
SELECT 'negative_prices' AS check_name, item_id AS label, NULL::TEXT AS month, final_price AS figure
FROM receipt_items WHERE final_price < 0
UNION ALL
SELECT 'receipts_without_items', receipt_id, NULL, total_spent
FROM receipts ANTI JOIN receipt_items USING (receipt_id)
UNION ALL
SELECT 'points_on_rejected', receipt_id, NULL, points_earned
FROM receipts WHERE points_earned > 0 AND upper(status) = 'REJECTED'
UNION ALL SELECT 'top_brands_by_receipts', name, NULL, NULL FROM top_brands_by_receipts
UNION ALL
SELECT 'monthly_brand_ranking', brand_name, month, receipt_count FROM monthly_brand_ranking
UNION ALL SELECT 'avg_spend_by_status', status, NULL, avg_spend FROM avg_spend_by_status
UNION ALL SELECT 'items_by_status', status, NULL, total_items FROM items_by_status
UNION ALL SELECT 'top_brand_by_spend', name, NULL, total_spend FROM top_brand_by_spend
