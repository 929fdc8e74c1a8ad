-- The keys that the load reads, in the order in which faults are reported.
SELECT source, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
FROM (VALUES
    ('users', ['_id', 'state', 'role', 'createdDate', 'lastLogin', 'active']),
    ('brands', [
        '_id', 'barcode', 'brandCode', 'category', 'categoryCode', 'cpg', 'topBrand', 'name'
    ]),
    ('receipts', [
        '_id', 'userId', 'bonusPointsEarned', 'bonusPointsEarnedReason', 'createDate',
        'dateScanned', 'finishedDate', 'modifyDate', 'pointsAwardedDate', 'pointsEarned',
        'purchaseDate', 'purchasedItemCount', 'rewardsReceiptStatus', 'totalSpent',
        'rewardsReceiptItemList'
    ]),
    ('items', ['barcode', 'description', 'itemPrice', 'finalPrice', 'quantityPurchased'])
) AS sources(source, fields)
