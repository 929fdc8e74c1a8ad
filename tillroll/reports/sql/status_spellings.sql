SELECT receipts.status AS spelling, upper(receipts.status) AS status, count(*) AS receipt_count
FROM receipts
GROUP BY receipts.status
