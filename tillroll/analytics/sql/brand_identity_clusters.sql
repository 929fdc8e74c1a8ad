WITH RECURSIVE links AS (
    SELECT a.brand_id, b.brand_id AS other
    FROM brands AS a JOIN brands AS b USING (barcode) WHERE barcode <> ''
    UNION
    SELECT a.brand_id, b.brand_id
    FROM brands AS a JOIN brands AS b USING (brand_code) WHERE brand_code <> ''
),
-- Only an entry with no lower neighbour can be the lowest of its cluster.
reached(brand_id, origin) AS (
    SELECT brand_id, brand_id
    FROM brands
    WHERE brand_id NOT IN (SELECT brand_id FROM links WHERE other < brand_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (brand_id)
)
SELECT
    brand_id,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT name) OVER (PARTITION BY cluster_id) AS name_count
FROM (SELECT brand_id, min(origin) AS cluster_id FROM reached GROUP BY brand_id)
JOIN brands USING (brand_id)
