-- The report is taken from the loaded rows, which stand in for the stored tables.
-- uses: loaded_users as app_users, loaded_brands as brands
-- uses: loaded_receipts as receipts, loaded_items as receipt_items
-- uses: stakeholder_report, bad_items_per_receipt
SELECT * FROM stakeholder_report
UNION ALL
SELECT 0, receipt_id, NULL, NULL, issue_count, issue_count || ' bad item(s)'
FROM bad_items_per_receipt
