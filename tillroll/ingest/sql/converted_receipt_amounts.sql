-- uses: converted_amounts
SELECT line_no, field, regexp_replace(member::TEXT, '\.0$', '') AS written, value, failed
FROM converted_amounts
WHERE source = 'receipts'
