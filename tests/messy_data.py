"""Generate synthetic test data with frequent nulls, ties, duplicates and malformed lines.

Each field is sampled from a small set of values so that edge cases occur in combination.
"""

import json
import random
from datetime import date, timedelta

NAMES = [
    None,
    "",
    "Acorn",
    "acorn ",
    "ACORN",
    "Birch",
    "Öak",
    "Zed|Z",
    "ﬁr",
    "😀",
    'Elm "No. 9"',
]
BARCODES = [
    None,
    "",
    " ",
    "007",
    "7",
    "7 ",
    "A1",
    "a1",
    *(f"code{n}" for n in range(14)),
]
DESCRIPTIONS = [
    None,
    "",
    " ",
    "ITEM NOT FOUND",
    " item not found",
    "Oats",
    " OATS",
    "Tea",
    "É 😀",
]
STATUSES = [
    None,
    "",
    "ACCEPTED",
    "Accepted",
    "accepted",
    "ACCEPTED ",
    "REJECTED",
    "PENDING",
]
STATES = [None, "", " ", "WI", " wi", "TX"]
PRICES = [None, 0.0, -0.0, -1.5, 0.125, 2.0, 2.0, 2.5, 2.5, 2.5, 3.25, 25.0, 250.0]
USER_IDS = ["", *(f"u{n}" for n in range(25))]

ABSENT = object()
VALID_TIMESTAMPS = [
    1_719_791_999_999,
    1_719_792_000_000,
    1_722_470_400_000,
    1_704_067_200_000,
    -1,
]
EMPTY_TIMESTAMPS = [0, None, "", {}]
INVALID_TIMESTAMPS = ["1719792000000", {"$numberLong": "1"}, 1_719_792_000_000_000, [1]]
AMOUNTS = [ABSENT, "2.50", 2.5, 3, " 4.25 ", "1.5e1", "-1", ".5", "7."]
INVALID_AMOUNTS = [None, "", "n/a", "12,50", "$4.19", "NaN", "1d", "0x10", [1], {}]
QUANTITIES = [ABSENT, 1, 2, 0, 2.7, -2.7, "4", " +3 "]
INVALID_QUANTITIES = [None, "2.7", "", "two", [1], {}]
MALFORMED_LINES = [
    "",
    "  ",
    "plain text",
    '{"_id":{"$oid":"cut',
    "[]",
    "17",
    "null",
    '"x"',
    "{} {}",
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    pick = random.Random(seed)
    receipts, items = _random_receipts_and_items(pick)
    return {
        "users": [_random_user(pick, user_id) for user_id in USER_IDS[:20]],
        "brands": [_random_brand(pick, index) for index in range(30)],
        "receipts": receipts,
        "items": items,
        "raw_users": _random_export_lines(pick, _random_user_document, 150),
        "raw_brands": _random_export_lines(pick, _random_brand_document, 150),
        "raw_receipts": _random_export_lines(pick, _random_receipt_document, 500),
    }


def _random_date(pick: random.Random, lookback_days: int = 240) -> date | None:
    return (
        None
        if pick.random() < 0.1
        else date(2024, 8, 31) - timedelta(pick.randrange(lookback_days))
    )


def _random_user(pick: random.Random, user_id: str) -> dict:
    return {
        "user_id": user_id,
        "state": pick.choice(STATES),
        "created_date": pick.choice(
            [_random_date(pick, 400), date(2024, 2, 29), date(2024, 2, 28)]
        ),
        "last_login": _random_date(pick),
        "role": pick.choice([None, "", "CONSUMER"]),
        "active": pick.choice([None, True, False]),
    }


def _random_brand(pick: random.Random, index: int) -> dict:
    return {
        "brand_id": f"b{index}",
        "barcode": pick.choice(BARCODES[:-3]),
        "brand_code": pick.choice(
            [None, "", "7", "X", "x", f"own{index}", f"own{index}"]
        ),
        "category": pick.choice([None, "", "Tea", "Grain"]),
        "cpg_id": pick.choice([None, "c1", "c2"]),
        "top_brand": pick.choice([None, True, False]),
        "name": pick.choice(NAMES),
    }


def _random_receipts_and_items(pick: random.Random) -> tuple[list[dict], list[dict]]:
    receipts, items, purchases = [], [], []
    for index in range(400):
        if purchases and pick.random() < 0.1:
            purchase_date, total, line_items = pick.choice(purchases)
            line_items = pick.sample(
                line_items, max(0, len(line_items) - pick.choice([0, 0, 1]))
            )
        else:
            purchase_date = _random_date(pick)
            total = pick.choice([*PRICES[:4], 2.5, 5.0, 250.0])
            line_items = [
                _random_item(pick)
                for _ in range(pick.choice([0, 1, 1, 2, 3, 6, 12, 25]))
            ]
            purchases.append((purchase_date, total, line_items))
        receipts.append(
            {
                "receipt_id": f"r{index}",
                "user_id": (
                    "u1" if pick.random() < 0.3 else pick.choice([None, *USER_IDS])
                ),
                "bonus_points_earned": pick.choice([None, 0, -5, 10]),
                "bonus_reason": pick.choice([None, "", "Full basket "]),
                "create_date": _random_date(pick),
                "scanned_date": _random_date(pick) if index else date(2024, 8, 31),
                "finished_date": _random_date(pick),
                "modify_date": pick.choice([_random_date(pick), date(2024, 7, 1)]),
                "points_awarded_date": _random_date(pick, 20),
                "points_earned": pick.choice(PRICES),
                "purchase_date": purchase_date,
                "item_count": pick.choice([None, 0, 1, 2]),
                "status": pick.choice(STATUSES),
                "total_spent": total,
            }
        )
        items += [{**item, "receipt_id": f"r{index}"} for item in line_items]
    items += [
        {**_random_item(pick), "receipt_id": pick.choice([None, "", "r410"])}
        for _ in range(30)
    ]
    return receipts, items


def _random_item(pick: random.Random) -> dict:
    is_unpackaged = pick.random() < 0.4
    return {
        "barcode": pick.choice(
            [*["7"] * 8, "007", None] if is_unpackaged else BARCODES
        ),
        "description": pick.choice(
            ["Leeks", " LEEKS ", "Tea"] if is_unpackaged else DESCRIPTIONS
        ),
        "item_price": pick.choice(PRICES),
        "final_price": pick.choice(PRICES),
        "quantity_purchased": pick.choice([None, 0, 1, 1, 1, 1, 2, 2]),
    }


def _random_export_lines(pick: random.Random, make_document, count: int) -> list[str]:
    lines = list(MALFORMED_LINES)
    for _ in range(count):
        line = json.dumps(
            _shuffle_present_fields(pick, make_document(pick)),
            ensure_ascii=pick.random() < 0.5,
        )
        lines += [line] * pick.choice([1, 1, 1, 2])
    return pick.sample(lines, len(lines))


def _shuffle_present_fields(pick: random.Random, fields: dict) -> dict:
    """Return the fields in random order, dropping those set to ``ABSENT``."""
    shuffled = pick.sample(list(fields.items()), len(fields))
    return {key: value for key, value in shuffled if value is not ABSENT}


def _choose_usual_or_rare(pick: random.Random, usual: list, rare: list) -> object:
    return pick.choice(rare if pick.random() < 0.04 else usual)


def _id(pick: random.Random, ids: list[str]) -> object:
    invalid_ids = [ABSENT, None, "bare", {}, {"$oid": None}, {"$oid": "x" * 51}]
    return (
        pick.choice(invalid_ids) if pick.random() < 0.1 else {"$oid": pick.choice(ids)}
    )


def _random_json_date(
    pick: random.Random, timestamps: list = VALID_TIMESTAMPS
) -> object:
    usual = [
        ABSENT,
        {},
        *({"$date": ts} for ts in [*timestamps, pick.choice(EMPTY_TIMESTAMPS)]),
    ]
    return _choose_usual_or_rare(
        pick, usual, [None, 5, *({"$date": ts} for ts in INVALID_TIMESTAMPS)]
    )


def _random_user_document(pick: random.Random) -> dict:
    return {
        "_id": _id(pick, [f"u{n}" for n in range(10, 70)]),
        "state": pick.choice([ABSENT, "😀" * 10, "eleven long", *STATES]),
        "role": _choose_usual_or_rare(
            pick, [ABSENT, "consumer", "é", "", "r" * 21], [None, 5, ["x"]]
        ),
        "createdDate": _random_json_date(pick),
        "lastLogin": _random_json_date(pick),
        "active": pick.choice([ABSENT, None, True, False]),
        "State": pick.choice([ABSENT, "other key"]),
    }


def _random_brand_document(pick: random.Random) -> dict:
    cpg_refs = [
        ABSENT,
        {},
        {"$id": {}},
        {"$id": {"$oid": None}},
        {"$id": {"$oid": "c1"}},
    ]
    return {
        "_id": _id(pick, [f"b{n}" for n in range(10, 70)]),
        "barcode": pick.choice([ABSENT, 7, *BARCODES]),
        "brandCode": _choose_usual_or_rare(pick, [ABSENT, None, "X"], ["c" * 101]),
        "category": pick.choice([ABSENT, None, "Tea"]),
        "cpg": _choose_usual_or_rare(
            pick, cpg_refs, [None, "c1", {"$id": None}, {"$id": "c1"}]
        ),
        "topBrand": pick.choice([ABSENT, None, True, False]),
        "name": pick.choice([ABSENT, *NAMES]),
    }


def _random_receipt_document(pick: random.Random) -> dict:
    items = [
        _choose_usual_or_rare(
            pick,
            [_shuffle_present_fields(pick, _random_item_document(pick))],
            [None, "text", 5, []],
        )
        for _ in range(pick.randrange(7))
    ]
    # Scans fall on or just after 15-minute boundaries, so many gaps are close to 30 minutes.
    scan_timestamps = [
        VALID_TIMESTAMPS[1] + pick.randrange(200) * 900_000 + pick.randrange(2)
        for _ in range(9)
    ]
    return {
        "_id": _id(pick, [f"r{n}" for n in range(300, 550)]),
        "userId": _choose_usual_or_rare(
            pick, ["u11", "u11", "u12", "u13", "u99"], [ABSENT, None, "u" * 51]
        ),
        "bonusPointsEarned": pick.choice([ABSENT, None, 5]),
        "bonusPointsEarnedReason": pick.choice([ABSENT, None, 'a "quoted"\nreason']),
        "createDate": _random_json_date(pick),
        "dateScanned": _random_json_date(pick, scan_timestamps),
        "finishedDate": _random_json_date(pick),
        "modifyDate": _random_json_date(pick),
        "pointsAwardedDate": _random_json_date(pick),
        "pointsEarned": _choose_usual_or_rare(pick, AMOUNTS, INVALID_AMOUNTS),
        "purchaseDate": _random_json_date(pick),
        "purchasedItemCount": pick.choice([ABSENT, None, 3]),
        "rewardsReceiptStatus": _choose_usual_or_rare(
            pick, [ABSENT, *STATUSES], ["s" * 51]
        ),
        "totalSpent": _choose_usual_or_rare(pick, AMOUNTS, INVALID_AMOUNTS),
        "rewardsReceiptItemList": _choose_usual_or_rare(
            pick, [items], [ABSENT, None, {"barcode": "7"}, "x"]
        ),
    }


def _random_item_document(pick: random.Random) -> dict:
    return {
        "barcode": _choose_usual_or_rare(pick, [ABSENT, 7, *BARCODES], ["b" * 101]),
        "description": pick.choice([ABSENT, *DESCRIPTIONS]),
        "itemPrice": _choose_usual_or_rare(pick, AMOUNTS, INVALID_AMOUNTS),
        "finalPrice": _choose_usual_or_rare(pick, AMOUNTS, INVALID_AMOUNTS),
        "quantityPurchased": _choose_usual_or_rare(
            pick, QUANTITIES, INVALID_QUANTITIES
        ),
    }
