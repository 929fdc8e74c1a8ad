-- uses: listed_items
SELECT * EXCLUDE (is_bad, first_bad) FROM listed_items WHERE first_bad IS NULL OR pos < first_bad
