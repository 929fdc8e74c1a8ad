-- Frequent sets are grown one name at a time, in name order, within each basket.
-- uses: basket_entries
WITH RECURSIVE baskets AS (SELECT count(DISTINCT receipt_id) AS total FROM basket_entries),
occurrences(receipt_id, members) AS (
    SELECT receipt_id, [name] FROM basket_entries
    UNION ALL
    SELECT receipt_id, list_append(members, name) AS grown
    FROM occurrences
    JOIN basket_entries USING (receipt_id)
    WHERE name > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(10, total / 200) FROM baskets)
)
SELECT
    array_to_string(members, '|') AS names,
    len(members)::INT AS set_size,
    count(*) AS receipt_count,
    count(*) / (SELECT total FROM baskets) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members
