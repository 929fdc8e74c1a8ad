-- The exported receipt versions that are newer than, or as new as, all others of their id.
-- uses: normalize_receipts
SELECT * FROM (
    FROM (FROM normalize_receipts WHERE receipt_id IS NOT NULL UNION ALL BY NAME FROM receipts)
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id ORDER BY modify_date DESC NULLS LAST, line_no DESC NULLS LAST
    ) = 1
)
WHERE line_no IS NOT NULL
