-- uses: converted_amounts, explode_items
SELECT line_no, pos, field, value
FROM converted_amounts SEMI JOIN explode_items USING (line_no, pos)
WHERE source = 'items' AND member IS NULL
