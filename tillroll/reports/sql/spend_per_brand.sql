-- uses: purchases
SELECT name, sum(amount) AS total_spend FROM purchases JOIN app_users USING (user_id) GROUP BY name
