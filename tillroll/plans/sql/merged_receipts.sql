-- uses: winning_versions
SELECT *, 'kept' AS change_type FROM receipts ANTI JOIN winning_versions USING (receipt_id)
UNION ALL
SELECT
    * EXCLUDE (line_no),
    CASE WHEN receipt_id IN (SELECT receipt_id FROM receipts) THEN 'updated' ELSE 'inserted' END
FROM winning_versions
