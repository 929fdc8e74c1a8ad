-- uses: sound_lines
SELECT
    line_no,
    id AS receipt_id,
    (doc ->> 'userId') AS user_id,
    coalesce((doc ->> 'bonusPointsEarned')::INT, 0) AS bonus_points_earned,
    (doc ->> 'bonusPointsEarnedReason') AS bonus_reason,
    dates['createDate'] AS create_date,
    dates['dateScanned'] AS scanned_date,
    dates['finishedDate'] AS finished_date,
    dates['modifyDate'] AS modify_date,
    dates['pointsAwardedDate'] AS points_awarded_date,
    amounts['pointsEarned'] AS points_earned,
    dates['purchaseDate'] AS purchase_date,
    coalesce((doc ->> 'purchasedItemCount')::INT, 0) AS item_count,
    (doc ->> 'rewardsReceiptStatus') AS status,
    amounts['totalSpent'] AS total_spent
FROM sound_lines
WHERE source = 'receipts'
