-- uses: normalize_users
WITH incoming AS (FROM normalize_users WHERE user_id IS NOT NULL)
SELECT *, 'kept' AS change_type FROM app_users ANTI JOIN incoming USING (user_id)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN app_users USING (user_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM app_users)
UNION ALL
SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM app_users) SEMI JOIN app_users USING (user_id)
