SELECT
    item_id, receipt_id, brand_id,
    name AS brand_name,
    count(brand_id) OVER (PARTITION BY item_id)::INT AS brand_matches,
    user_id,
    app_users.user_id IS NOT NULL AS known_user,
    state,
    upper(status) AS status,
    strftime(purchase_date, '%Y-%m') AS purchase_month,
    final_price * quantity_purchased AS line_amount
FROM receipt_items
JOIN receipts USING (receipt_id)
LEFT JOIN brands USING (barcode)
LEFT JOIN app_users USING (user_id)
