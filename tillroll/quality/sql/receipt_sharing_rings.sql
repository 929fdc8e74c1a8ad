-- uses: paper_receipts
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other, paper
    FROM paper_receipts AS a
    JOIN paper_receipts AS b USING (paper)
    WHERE a.user_id <> b.user_id
),
reachable(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reachable.user_id, links.other
    FROM reachable JOIN links ON reachable.other = links.user_id
),
members AS (SELECT user_id, min(other) AS ring_id FROM reachable GROUP BY user_id)
SELECT user_id, ring_id, ring_size, shared_papers
FROM members
JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, count(DISTINCT paper) AS shared_papers
    FROM members JOIN links USING (user_id)
    GROUP BY ring_id
) USING (ring_id)
