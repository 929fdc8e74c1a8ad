-- uses: normalize_users
SELECT * FROM normalize_users
WHERE length(user_id) <= 50 AND coalesce(length(state), 0) <= 10 AND length(role) <= 20
