-- uses: top_brands_by_receipts, monthly_brand_ranking, avg_spend_by_status, items_by_status
-- uses: top_brand_by_spend, top_brand_by_transactions
SELECT
    1 AS question, name AS label, NULL::TEXT AS month, NULL::INT AS brand_rank,
    receipt_count::DOUBLE AS figure, receipt_count || ' receipts' AS figure_text
FROM top_brands_by_receipts
UNION ALL
SELECT 2, brand_name, month, brand_rank, receipt_count, receipt_count || ' receipts'
FROM monthly_brand_ranking
UNION ALL
SELECT 3, status, NULL, NULL, avg_spend, printf('$%.2f', avg_spend) FROM avg_spend_by_status
UNION ALL
SELECT 4, status, NULL, NULL, total_items, total_items || ' items' FROM items_by_status
UNION ALL
SELECT 5, name, NULL, NULL, total_spend, printf('$%.2f', total_spend) FROM top_brand_by_spend
UNION ALL
SELECT 6, name, NULL, NULL, txn_count, txn_count || ' transactions' FROM top_brand_by_transactions
