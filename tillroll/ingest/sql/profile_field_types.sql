-- uses: export_objects
SELECT
    source,
    field,
    CASE
        WHEN json_type(doc -> field) = 'VARCHAR' THEN 'string'
        WHEN json_type(doc -> field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(doc -> field))
    END AS json_type,
    count(*) AS value_count
FROM (SELECT source, doc, unnest(json_keys(doc)) AS field FROM export_objects)
GROUP BY ALL
