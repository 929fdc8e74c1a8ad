-- The lines and the items that are JSON objects.
-- uses: export_lines, listed_elements
SELECT source, line_no, NULL::INT AS pos, doc FROM export_lines WHERE json_type(doc) = 'OBJECT'
UNION ALL
SELECT 'items', line_no, pos, doc FROM listed_elements WHERE json_type(doc) = 'OBJECT'
