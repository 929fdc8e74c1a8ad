-- uses: normalize_receipts, explode_items
WITH headers AS (FROM receipts UNION ALL BY NAME FROM normalize_receipts),
lines AS (FROM receipt_items UNION ALL BY NAME FROM explode_items),
cells(table_name, column_name, line_no, number, text) AS (
    SELECT 'receipts', 'bonus_points_earned', line_no, bonus_points_earned, NULL::TEXT FROM headers
    UNION ALL SELECT 'receipts', 'points_earned', line_no, points_earned, NULL FROM headers
    UNION ALL SELECT 'receipts', 'item_count', line_no, item_count, NULL FROM headers
    UNION ALL SELECT 'receipts', 'total_spent', line_no, total_spent, NULL FROM headers
    UNION ALL SELECT 'receipts', 'status', line_no, NULL, status FROM headers
    UNION ALL SELECT 'receipts', 'bonus_reason', line_no, NULL, bonus_reason FROM headers
    UNION ALL SELECT 'items', 'item_price', line_no, item_price, NULL FROM lines
    UNION ALL SELECT 'items', 'final_price', line_no, final_price, NULL FROM lines
    UNION ALL SELECT 'items', 'quantity_purchased', line_no, quantity_purchased, NULL FROM lines
    UNION ALL SELECT 'items', 'barcode', line_no, NULL, barcode FROM lines
),
counts AS (
    SELECT
        table_name, column_name, number, text,
        text IS NOT NULL OR coalesce(NOT isnan(number), false) AS has_value,
        count(*) - count(line_no) AS stored,
        count(line_no) AS exported
    FROM cells
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        stored / nullif(sum(stored) OVER whole, 0) - exported / nullif(sum(exported) OVER whole, 0)
            AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY column_name, has_value)
),
running AS (
    SELECT *, sum(gap) OVER (PARTITION BY column_name, has_value ORDER BY number) AS gap_so_far
    FROM shares
),
measured AS (
    SELECT
        table_name,
        column_name,
        sum(stored * has_value::INT)::BIGINT AS old_values,
        sum(exported * has_value::INT)::BIGINT AS new_values,
        sum(stored * (NOT has_value)::INT)::BIGINT AS old_nulls,
        sum(exported * (NOT has_value)::INT)::BIGINT AS new_nulls,
        coalesce(
            sum(abs(gap)) FILTER (text IS NOT NULL) / 2, max(abs(gap_so_far)) FILTER (has_value)
        ) AS distance
    FROM running
    GROUP BY ALL
)
SELECT *, coalesce(round(distance, 9) > 0.1, false) AS drifted FROM measured
