WITH worded AS (
    SELECT item_id, nullif(barcode, '') AS barcode, upper(trim(description, ' ')) AS wording
    FROM receipt_items
    WHERE wording NOT IN ('', 'ITEM NOT FOUND')
),
ballots AS (
    SELECT
        wording,
        barcode AS suggested_barcode,
        count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY wording)::BIGINT AS donor_rows
    FROM worded
    WHERE barcode IS NOT NULL
    GROUP BY wording, barcode
)
SELECT item_id, suggested_barcode, votes, donor_rows
FROM worded
JOIN ballots USING (wording)
WHERE barcode IS NULL AND votes > donor_rows / 2
