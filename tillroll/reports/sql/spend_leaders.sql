-- uses: spend_per_brand
SELECT * FROM spend_per_brand
ORDER BY round(total_spend * 100) DESC NULLS LAST, name NULLS FIRST
LIMIT 5
