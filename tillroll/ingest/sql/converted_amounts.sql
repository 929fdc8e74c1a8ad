-- uses: loaded_members
SELECT
    source, line_no, pos, field, place, member,
    CASE
        WHEN kind IS NULL THEN 0
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN member::DOUBLE
        WHEN regexp_full_match(member ->> '$', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN (member ->> '$')::DOUBLE
    END AS value,
    value IS NULL AS failed
FROM loaded_members
WHERE field IN ('pointsEarned', 'totalSpent', 'itemPrice', 'finalPrice')
