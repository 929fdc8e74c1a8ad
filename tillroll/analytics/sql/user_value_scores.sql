SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY receipt_count) - 1) // count(*) OVER ())::INT
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT
        user_id,
        ((SELECT max(scanned_date) FROM receipts) - max(scanned_date))::INT AS recency_days,
        count(*) AS receipt_count,
        coalesce(sum(round(total_spent * 100)), 0)::BIGINT AS spend_cents
    FROM receipts
    WHERE upper(status) = 'ACCEPTED' AND user_id IS NOT NULL AND scanned_date IS NOT NULL
    GROUP BY user_id
)
