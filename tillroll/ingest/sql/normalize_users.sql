-- uses: sound_lines
SELECT
    id AS user_id,
    (doc ->> 'state') AS state,
    dates['createdDate'] AS created_date,
    dates['lastLogin'] AS last_login,
    upper(coalesce(doc ->> 'role', '')) AS role,
    CASE WHEN (doc -> 'active') IS NULL THEN false ELSE (doc ->> 'active')::BOOLEAN END AS active
FROM sound_lines
WHERE source = 'users'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
