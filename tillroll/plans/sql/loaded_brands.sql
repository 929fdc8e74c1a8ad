-- uses: normalize_brands
SELECT * FROM normalize_brands
WHERE length(brand_id) <= 50
    AND coalesce(length(cpg_id), 0) <= 50
    AND coalesce(length(name), 0) <= 255
    AND greatest(
        0, length(barcode), length(brand_code), length(category), length(category_code)
    ) <= 100
