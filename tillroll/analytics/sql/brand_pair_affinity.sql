-- uses: basket_entries
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY name) AS baskets FROM basket_entries)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    count(*) AS pair_receipts,
    a.baskets AS receipts_a,
    b.baskets AS receipts_b,
    count(*) * (SELECT count(DISTINCT receipt_id) FROM basket_entries) / (a.baskets * b.baskets)
        AS lift
FROM counted AS a
JOIN counted AS b ON a.receipt_id = b.receipt_id AND a.name < b.name
GROUP BY a.name, b.name, a.baskets, b.baskets
HAVING count(*) >= 5
