SELECT * REPLACE (upper(status) AS status)
FROM receipts
WHERE upper(status) IN ('ACCEPTED', 'REJECTED')
