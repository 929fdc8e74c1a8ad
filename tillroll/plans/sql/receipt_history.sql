-- uses: normalize_receipts
WITH versions AS (
    FROM (FROM normalize_receipts WHERE receipt_id IS NOT NULL UNION ALL BY NAME FROM receipts)
    SELECT receipt_id, modify_date, upper(status) AS status, points_earned, total_spent
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id, modify_date ORDER BY line_no DESC NULLS LAST
    ) = 1
),
openings AS (
    FROM versions
    WINDOW by_date AS (PARTITION BY receipt_id ORDER BY modify_date NULLS FIRST)
    QUALIFY row_number() OVER by_date = 1
        OR status IS DISTINCT FROM lag(status) OVER by_date
        OR points_earned IS DISTINCT FROM lag(points_earned) OVER by_date
        OR total_spent IS DISTINCT FROM lag(total_spent) OVER by_date
)
SELECT
    receipt_id,
    (row_number() OVER by_date)::INT AS period_no,
    status,
    points_earned,
    total_spent,
    modify_date AS valid_from,
    lead(modify_date) OVER by_date AS valid_to,
    lead(receipt_id) OVER by_date IS NULL AS is_current
FROM openings
WINDOW by_date AS (PARTITION BY receipt_id ORDER BY modify_date NULLS FIRST)
