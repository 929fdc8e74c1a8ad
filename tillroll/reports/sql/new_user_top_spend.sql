-- uses: new_user_purchases
SELECT name, sum(amount) AS total_spend
FROM new_user_purchases
GROUP BY name
ORDER BY round(total_spend * 100) DESC NULLS LAST, name NULLS FIRST
LIMIT 1
