-- uses: winning_versions, explode_items
SELECT * FROM receipt_items ANTI JOIN winning_versions USING (receipt_id)
UNION ALL
SELECT * EXCLUDE (line_no, pos) FROM explode_items SEMI JOIN winning_versions USING (line_no)
