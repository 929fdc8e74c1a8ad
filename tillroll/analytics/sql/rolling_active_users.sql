SELECT
    day AS scanned_date,
    count(*) FILTER (scanned_date = day) AS receipt_count,
    count(DISTINCT user_id) FILTER (scanned_date = day) AS users_1d,
    count(DISTINCT user_id) FILTER (scanned_date > day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT scanned_date AS day FROM receipts)
JOIN receipts ON scanned_date BETWEEN day - 29 AND day
GROUP BY day
