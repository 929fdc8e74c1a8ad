-- uses: normalize_brands
SELECT
    brand_id,
    change_type,
    CASE WHEN change_type = 'edited' THEN differences END AS changed_columns,
    old_name,
    new_name
FROM (
    SELECT
        coalesce(old.brand_id, new.brand_id) AS brand_id,
        concat_ws(
            ',',
            if(old.barcode IS DISTINCT FROM new.barcode, 'barcode', NULL),
            if(old.brand_code IS DISTINCT FROM new.brand_code, 'brand_code', NULL),
            if(old.category IS DISTINCT FROM new.category, 'category', NULL),
            if(old.category_code IS DISTINCT FROM new.category_code, 'category_code', NULL),
            if(old.cpg_id IS DISTINCT FROM new.cpg_id, 'cpg_id', NULL),
            if(old.top_brand IS DISTINCT FROM new.top_brand, 'top_brand', NULL),
            if(old.name IS DISTINCT FROM new.name, 'name', NULL)
        ) AS differences,
        CASE
            WHEN old.brand_id IS NULL THEN 'added'
            WHEN new.brand_id IS NULL THEN 'removed'
            WHEN differences <> '' THEN 'edited'
        END AS change_type,
        old.name AS old_name,
        new.name AS new_name
    FROM brands AS old
    FULL JOIN (FROM normalize_brands WHERE brand_id IS NOT NULL) AS new
        ON old.brand_id = new.brand_id
)
WHERE change_type IS NOT NULL
