-- uses: paper_receipts
SELECT
    receipt_id,
    first_value(receipt_id) OVER by_scan AS original_id,
    count(*) OVER (PARTITION BY paper) AS group_size,
    coalesce(user_id = first_value(user_id) OVER by_scan, false) AS same_user,
    points_earned
FROM paper_receipts
WINDOW by_scan AS (PARTITION BY paper ORDER BY scanned_date NULLS LAST, receipt_id)
QUALIFY receipt_id <> original_id
