SELECT
    user_id,
    points_awarded_date AS award_date,
    count(*) AS receipt_count,
    coalesce(sum(points_earned), 0) AS points,
    coalesce(sum(bonus_points_earned), 0)::BIGINT AS bonus_points,
    sum(points) OVER (PARTITION BY user_id ORDER BY award_date) AS running_points
FROM receipts
WHERE user_id IS NOT NULL AND points_awarded_date IS NOT NULL
GROUP BY user_id, points_awarded_date
