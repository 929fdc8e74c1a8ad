-- uses: listed_items
SELECT item_id, receipt_id, line_no, pos FROM listed_items WHERE NOT is_bad
