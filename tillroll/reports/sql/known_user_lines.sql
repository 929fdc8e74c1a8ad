-- uses: branded_lines
SELECT * FROM branded_lines SEMI JOIN app_users USING (user_id)
