-- uses: normalize_users, normalize_brands, normalize_receipts, explode_items
WITH declared(table_name, column_name, max_length, is_key) AS (VALUES
    ('users', 'user_id', 50, true),
    ('users', 'state', 10, false),
    ('users', 'role', 20, false),
    ('brands', 'brand_id', 50, true),
    ('brands', 'barcode', 100, false),
    ('brands', 'brand_code', 100, false),
    ('brands', 'category', 100, false),
    ('brands', 'category_code', 100, false),
    ('brands', 'cpg_id', 50, false),
    ('brands', 'name', 255, false),
    ('receipts', 'receipt_id', 50, true),
    ('receipts', 'user_id', 50, false),
    ('receipts', 'status', 50, false),
    ('items', 'receipt_id', 50, false),
    ('items', 'barcode', 100, false)
),
built(table_name, doc) AS (
    SELECT 'users', to_json(normalize_users) FROM normalize_users
    UNION ALL SELECT 'brands', to_json(normalize_brands) FROM normalize_brands
    UNION ALL SELECT 'receipts', to_json(normalize_receipts) FROM normalize_receipts
    UNION ALL SELECT 'items', to_json(explode_items) FROM explode_items
),
cells AS (SELECT *, (doc ->> column_name) AS value FROM declared LEFT JOIN built USING (table_name))
SELECT
    table_name, column_name, 'max_length' AS rule,
    count(*) FILTER (length(value) > max_length) AS violations
FROM cells GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'not_null', count(doc) - count(value)
FROM cells WHERE is_key GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'unique', count(value) - count(DISTINCT value)
FROM cells WHERE is_key GROUP BY ALL
