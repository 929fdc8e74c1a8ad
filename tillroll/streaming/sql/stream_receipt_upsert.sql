-- uses: normalize_receipts
SELECT
    receipt_id, line_no, status, modify_date, points_earned, total_spent,
    count(*) OVER (PARTITION BY receipt_id) AS version_count
FROM normalize_receipts
WHERE receipt_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY receipt_id ORDER BY modify_date DESC NULLS LAST, line_no DESC
) = 1
