-- uses: loaded_members
SELECT
    source, line_no, field, place, member,
    (member -> '/$date') AS moment,
    CASE WHEN json_type(moment) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN moment::DOUBLE END AS ms,
    CASE WHEN ms <> 0 AND ms BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(floor(ms)::BIGINT)::DATE
    END AS value,
    CASE
        WHEN kind IS NULL THEN false
        WHEN kind <> 'OBJECT' THEN true
        WHEN moment IS NULL OR ms = 0 THEN false
        WHEN moment::TEXT IN ('null', '""', '{}', '[]', 'false') THEN false
        ELSE value IS NULL
    END AS failed
FROM loaded_members
WHERE field ILIKE '%date%' OR field = 'lastLogin'
