SELECT * REPLACE (
    coalesce(bonus_points_earned, 0) AS bonus_points_earned,
    coalesce(points_earned, 0) AS points_earned,
    coalesce(item_count, 0) AS item_count,
    coalesce(total_spent, 0) AS total_spent
)
FROM receipts
