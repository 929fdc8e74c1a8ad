-- uses: listed_items
SELECT
    line_no,
    receipt_id,
    count(*)::INT AS listed_items,
    first_bad AS kept_items,
    count(*) FILTER (is_bad)::INT AS bad_items,
    count(*) FILTER (pos > first_bad AND NOT is_bad)::INT AS recoverable_items,
    coalesce(sum(final_price * quantity_purchased) FILTER (pos > first_bad AND NOT is_bad), 0)
        AS recoverable_spend
FROM listed_items
WHERE first_bad IS NOT NULL
GROUP BY line_no, receipt_id, first_bad
