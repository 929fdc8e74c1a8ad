-- uses: export_lines
SELECT
    source,
    (doc ->> '/_id/$oid') AS document_id,
    count(*) AS line_count,
    count(DISTINCT line_text) AS version_count,
    min(line_no) AS first_line_no,
    max(line_no) AS last_line_no
FROM export_lines
WHERE json_type(doc -> '/_id/$oid') = 'VARCHAR'
GROUP BY ALL
HAVING count(*) > 1
