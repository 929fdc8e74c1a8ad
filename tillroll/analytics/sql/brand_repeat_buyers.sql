-- uses: purchases
SELECT
    name,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
    repeat_buyers / buyers AS repeat_rate,
    median(gap)::DOUBLE AS median_gap_days
FROM (
    SELECT
        *,
        purchase_date - lag(purchase_date) OVER (PARTITION BY name, user_id ORDER BY purchase_date)
            AS gap
    FROM (SELECT DISTINCT name, user_id, purchase_date FROM purchases)
    WHERE COLUMNS(*) IS NOT NULL
)
GROUP BY name
