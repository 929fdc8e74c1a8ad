-- uses: reviewed_receipts
SELECT
    scanned_date,
    status,
    count(*) AS receipt_count,
    avg(total_spent) AS avg_spend,
    coalesce(sum(units), 0)::BIGINT AS total_items
FROM reviewed_receipts
LEFT JOIN (
    SELECT receipt_id, sum(quantity_purchased) AS units FROM receipt_items GROUP BY ALL
) USING (receipt_id)
GROUP BY ALL
