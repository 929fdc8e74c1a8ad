SELECT
    cohort_month,
    date_diff('month', created_date, scanned_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(*) AS receipt_count,
    active_users / cohort_size AS retention
FROM (
    SELECT
        *,
        strftime(created_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM app_users
)
JOIN receipts USING (user_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
