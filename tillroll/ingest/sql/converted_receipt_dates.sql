-- uses: converted_dates
SELECT line_no, field, member::TEXT AS written, value, failed
FROM converted_dates
WHERE source = 'receipts'
