-- uses: export_lines
WITH scans AS (
    SELECT DISTINCT
        (doc ->> 'userId') AS user_id,
        (doc ->> '/_id/$oid') AS receipt_id,
        try_cast(doc ->> '/dateScanned/$date' AS BIGINT) AS ms
    FROM export_lines
    WHERE source = 'receipts'
        AND json_type(doc -> 'userId') = 'VARCHAR'
        AND json_type(doc -> '/_id/$oid') = 'VARCHAR'
        AND json_type(doc -> '/dateScanned/$date') IN ('BIGINT', 'UBIGINT')
        AND ms BETWEEN 1 AND 253402300799999
),
pauses AS (SELECT *, ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS pause FROM scans)
SELECT user_id, min(ms) AS start_ms, max(ms) AS end_ms, count(DISTINCT receipt_id) AS receipt_count
FROM (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ms) AS sitting
    FROM pauses
)
GROUP BY user_id, sitting
