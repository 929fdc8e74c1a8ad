-- uses: sound_lines
SELECT
    id AS brand_id,
    (doc ->> 'barcode') AS barcode,
    (doc ->> 'brandCode') AS brand_code,
    (doc ->> 'category') AS category,
    (doc ->> 'categoryCode') AS category_code,
    (doc ->> '/cpg/$id/$oid') AS cpg_id,
    CASE
        WHEN (doc -> 'topBrand') IS NULL THEN false ELSE (doc ->> 'topBrand')::BOOLEAN
    END AS top_brand,
    (doc ->> 'name') AS name
FROM sound_lines
WHERE source = 'brands'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
