-- The lines that are not rejected, with their dates and amounts by key.
-- uses: export_lines, reject_records, converted_dates, converted_amounts
SELECT source, line_no, doc, (doc ->> '/_id/$oid') AS id, dates, amounts
FROM export_lines
ANTI JOIN reject_records USING (source, line_no)
LEFT JOIN (
    SELECT source, line_no, map_from_entries(list((field, value))) AS dates
    FROM converted_dates GROUP BY ALL
) USING (source, line_no)
LEFT JOIN (
    SELECT source, line_no, map_from_entries(list((field, value))) AS amounts
    FROM converted_amounts WHERE source = 'receipts' GROUP BY ALL
) USING (source, line_no)
