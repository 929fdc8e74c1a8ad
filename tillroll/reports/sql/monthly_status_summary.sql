SELECT
    strftime(scanned_date, '%Y-%m') AS scan_month,
    upper(status) AS status,
    count(*) AS receipt_count,
    count(DISTINCT user_id) AS user_count,
    avg(total_spent) AS avg_spend,
    coalesce(sum(points_earned), 0) AS total_points,
    coalesce(sum(units), 0)::BIGINT AS total_items,
    list_sort(list(finished_date - scanned_date) FILTER (finished_date >= scanned_date))[
        (9 * count(*) FILTER (finished_date >= scanned_date) + 9) // 10
    ]::INT AS p90_review_days
FROM receipts
LEFT JOIN (
    SELECT receipt_id, sum(quantity_purchased) AS units FROM receipt_items GROUP BY ALL
) USING (receipt_id)
GROUP BY 1, 2
