-- uses: loaded_members
SELECT
    line_no, pos, field, member,
    CASE
        WHEN kind IS NULL THEN 1
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(trunc(member::DOUBLE) AS INT)
        WHEN regexp_full_match(member ->> '$', '\s*[+-]?\d+\s*')
            THEN try_cast(member ->> '$' AS INT)
    END AS value
FROM loaded_members
WHERE field = 'quantityPurchased'
