-- uses: loaded_members
SELECT source, coalesce(absent, '') AS absent_keys, count(*) AS document_count
FROM (
    SELECT source, string_agg(field, ',' ORDER BY place) FILTER (kind IS NULL) AS absent
    FROM loaded_members
    GROUP BY source, line_no, pos
)
GROUP BY ALL
