-- uses: export_lines, loaded_members, converted_dates, converted_amounts
WITH faults AS (
    SELECT source, line_no, field, place FROM converted_dates WHERE failed
    UNION ALL
    SELECT source, line_no, field, place FROM converted_amounts WHERE failed
    UNION ALL
    SELECT source, line_no, field, place
    FROM loaded_members
    WHERE (field IN ('_id', 'cpg') AND kind <> 'OBJECT')
        OR (field = 'cpg' AND json_type(member -> '/$id') <> 'OBJECT')
        OR (field = 'role' AND kind <> 'VARCHAR')
        OR (field = '_id' AND source = 'receipts' AND (member -> '/$oid') IS NULL)
),
first_faults AS (SELECT source, line_no, arg_min(field, place) AS field FROM faults GROUP BY ALL)
SELECT
    source,
    line_no,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN field IS NOT NULL THEN 'bad_field'
    END AS reason,
    field,
    line_text
FROM export_lines
LEFT JOIN first_faults USING (source, line_no)
WHERE reason IS NOT NULL
