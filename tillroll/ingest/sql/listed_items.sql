-- Every element on a sound receipt line, and where the line's first bad element is.
-- uses: listed_elements, normalize_receipts, converted_amounts, converted_quantities
WITH converted AS (
    SELECT
        line_no,
        pos,
        md5(concat_ws(':', pos, receipt_id)) AS item_id,
        receipt_id,
        (doc ->> 'barcode') AS barcode,
        CASE WHEN (doc -> 'description') IS NULL THEN '' ELSE doc ->> 'description' END
            AS description,
        shelf.value AS item_price,
        paid.value AS final_price,
        quantity.value AS quantity_purchased
    FROM listed_elements
    JOIN normalize_receipts USING (line_no)
    LEFT JOIN (FROM converted_amounts WHERE field = 'itemPrice') AS shelf USING (line_no, pos)
    LEFT JOIN (FROM converted_amounts WHERE field = 'finalPrice') AS paid USING (line_no, pos)
    LEFT JOIN converted_quantities AS quantity USING (line_no, pos)
)
SELECT
    *,
    item_price IS NULL OR final_price IS NULL OR quantity_purchased IS NULL AS is_bad,
    min(pos) FILTER (is_bad) OVER (PARTITION BY line_no) AS first_bad
FROM converted
