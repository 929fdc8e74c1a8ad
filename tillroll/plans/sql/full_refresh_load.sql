-- uses: loaded_users, loaded_brands, loaded_receipts, loaded_items
SELECT
    'users' AS table_name,
    count(*) AS loaded_rows,
    (SELECT count(*) FROM normalize_users) - count(*) AS refused_rows,
    5 * count(*) - count(state) - count(created_date) - count(last_login) - count(role)
        - count(active) AS null_values,
    0::DOUBLE AS amount
FROM loaded_users
UNION ALL
SELECT
    'brands',
    count(*),
    (SELECT count(*) FROM normalize_brands) - count(*),
    7 * count(*) - count(barcode) - count(brand_code) - count(category) - count(category_code)
        - count(cpg_id) - count(top_brand) - count(name),
    0
FROM loaded_brands
UNION ALL
SELECT
    'receipts',
    count(*),
    (SELECT count(*) FROM normalize_receipts) - count(*),
    9 * count(*) - count(user_id) - count(bonus_reason) - count(create_date) - count(scanned_date)
        - count(finished_date) - count(modify_date) - count(points_awarded_date)
        - count(purchase_date) - count(status),
    coalesce(sum(total_spent), 0)
FROM loaded_receipts
UNION ALL
SELECT
    'items',
    count(*),
    (SELECT count(*) FROM explode_items) - count(*),
    2 * count(*) - count(barcode) - count(description),
    coalesce(sum(final_price * quantity_purchased), 0)
FROM loaded_items
