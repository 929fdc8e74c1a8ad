-- uses: purchases
WITH bought AS (
    SELECT nullif(upper(trim(state, ' ')), '') AS state, name, receipt_id, user_id
    FROM purchases
    JOIN app_users USING (user_id)
)
SELECT
    state,
    name,
    count(DISTINCT receipt_id) AS receipt_count,
    count(DISTINCT user_id) AS buyer_count,
    receipt_count / (
        SELECT count(DISTINCT receipt_id) FROM bought AS peers
        WHERE peers.state IS NOT DISTINCT FROM bought.state
    ) AS receipt_share,
    rank() OVER (PARTITION BY state ORDER BY receipt_count DESC)::INT AS brand_rank
FROM bought
GROUP BY state, name
QUALIFY brand_rank <= 3
