-- uses: purchases
SELECT
    (3 - bit_count(grouping(category, cpg_id, name)))::INT AS depth,
    category, cpg_id, name,
    count(*) AS item_rows,
    count(DISTINCT receipt_id) AS receipt_count,
    sum(coalesce(amount, 0)) AS spend
FROM purchases
WHERE brand_id IN (SELECT min(brand_id) FROM brands GROUP BY barcode)
GROUP BY ROLLUP (category, cpg_id, name)
HAVING count(*) > 0
