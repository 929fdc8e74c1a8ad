-- uses: converted_quantities
SELECT
    line_no, pos, field,
    regexp_replace(member::TEXT, '\.0$', '') AS written,
    value,
    value IS NULL AS failed
FROM converted_quantities
