SELECT receipt_id, rule, gap_days::INT AS gap_days
FROM (
    UNPIVOT (
        SELECT
            receipt_id,
            purchase_date - scanned_date AS scanned_before_purchase,
            scanned_date - finished_date AS finished_before_scanned,
            finished_date - points_awarded_date AS awarded_before_finished,
            create_date - modify_date AS modified_before_created,
            created_date - scanned_date AS scanned_before_signup
        FROM receipts
        LEFT JOIN app_users USING (user_id)
    )
    ON COLUMNS(* EXCLUDE (receipt_id)) INTO NAME rule VALUE gap_days
)
WHERE gap_days > 0
