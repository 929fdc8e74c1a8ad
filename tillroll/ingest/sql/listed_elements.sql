-- Every element of every receipt's item list, object or not.
-- uses: export_lines
SELECT line_no, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS doc
FROM (
    SELECT line_no, json_extract(doc, '$.rewardsReceiptItemList[*]') AS elements
    FROM export_lines
    WHERE source = 'receipts'
)
