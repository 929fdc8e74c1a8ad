-- uses: export_lines
SELECT
    source,
    row_number() OVER (PARTITION BY source ORDER BY line_no) AS line_no,
    CASE
        WHEN json_type(doc) = 'VARCHAR' THEN 'string'
        WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(doc))
    END AS json_type,
    length(line_text)::INT AS line_length
FROM export_lines
