-- uses: loaded_keys, loaded_members
SELECT
    source,
    field,
    count(line_no) - count(kind) AS absent_count,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(line_no) AS row_count
FROM loaded_keys
LEFT JOIN loaded_members USING (source, field)
GROUP BY ALL
