-- uses: loaded_users, loaded_brands, loaded_receipts, loaded_items, stored_row_counts
SELECT table_name, appended_rows, row_count + appended_rows AS row_count
FROM (
    SELECT 'users', count(*) FROM loaded_users ANTI JOIN app_users USING (user_id)
    UNION ALL SELECT 'brands', count(*) FROM loaded_brands ANTI JOIN brands USING (brand_id)
    UNION ALL SELECT 'receipts', count(*) FROM loaded_receipts ANTI JOIN receipts USING (receipt_id)
    UNION ALL SELECT 'items', count(*) FROM loaded_items ANTI JOIN receipts USING (receipt_id)
) AS appended(table_name, appended_rows)
JOIN stored_row_counts USING (table_name)
