SELECT receipt_id, count(*) AS not_found_count
FROM receipt_items
WHERE description = 'ITEM NOT FOUND'
GROUP BY ALL
