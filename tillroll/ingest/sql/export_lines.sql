-- Every line of the three exports. doc is null where the line is not valid JSON.
SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
FROM (
    SELECT 'users' AS source, * FROM raw_users
    UNION ALL SELECT 'brands', * FROM raw_brands
    UNION ALL SELECT 'receipts', * FROM raw_receipts
)
