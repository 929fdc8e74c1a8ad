-- uses: bad_item_lines
SELECT receipt_id, count(*) AS issue_count FROM bad_item_lines GROUP BY ALL
