"""Three small synthetic exports with hand-computed expected tables and results."""

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import as_line, make_lines_df
from tillroll.sources.exports import Exports

JAN_01 = {"$date": 1_609_459_200_000}
JAN_15 = {"$date": 1_610_668_800_000}
JAN_31_LAST_MS = {"$date": 1_612_137_599_999}
FEB_01 = {"$date": 1_612_137_600_000}
FEB_10 = {"$date": 1_612_915_200_000}


def make_document(document_id: str | None, **members: object) -> dict:
    return {"_id": {"$oid": document_id}, **members}


def make_receipt(receipt_id: str | None, *items: object, **members: object) -> dict:
    return make_document(
        receipt_id, **{"rewardsReceiptItemList": list(items), **members}
    )


DOCUMENTS = {
    "users": [
        make_document(
            "u1",
            state="WI",
            role="consumer",
            active=True,
            createdDate=JAN_01,
            lastLogin=JAN_31_LAST_MS,
        ),
        make_document("u1", state="IL", role="consumer"),
        make_document(
            "u2", createdDate={"$date": 1_577_836_800_000}, lastLogin={"$date": 0}
        ),
        make_document("u3", role=None),
        make_document("u3", role="staff", active=None),
        make_document("u4", createdDate={"$date": "1609459200000"}),
    ],
    "brands": [
        make_document(
            "b1",
            barcode="100",
            name="Acorn",
            brandCode="ACORN",
            category="Baking",
            categoryCode="BAKING",
            cpg={"$id": {"$oid": "c1"}},
            topBrand=True,
        ),
        make_document("b2", barcode="200", name="Birch"),
        make_document("b3", barcode="200", name="Birch"),
        make_document("b4", barcode="300", name="Cedar"),
        make_document("b1", barcode="900", name="Late copy"),
        make_document("b5", barcode="500", name="Elm", cpg=None),
    ],
    "receipts": [
        make_receipt(
            "r1",
            {
                "barcode": "100",
                "description": "Flour",
                "itemPrice": "2.50",
                "finalPrice": "2.00",
                "quantityPurchased": 2,
            },
            {"barcode": "200", "finalPrice": "6.00"},
            userId="u1",
            rewardsReceiptStatus="Accepted",
            totalSpent="10.00",
            pointsEarned="5.0",
            bonusPointsEarned=5,
            purchasedItemCount=3,
            dateScanned=JAN_15,
            purchaseDate=JAN_15,
        ),
        make_receipt(
            "r2",
            {"barcode": "100", "finalPrice": 1},
            {"barcode": "200", "finalPrice": "10.00", "quantityPurchased": 2.7},
            {"barcode": "300", "finalPrice": "9.00"},
            userId="u2",
            rewardsReceiptStatus="REJECTED",
            totalSpent=36,
            dateScanned=FEB_01,
            purchaseDate=JAN_31_LAST_MS,
        ),
        make_receipt(
            "r3",
            {"barcode": "100", "finalPrice": "5.00", "quantityPurchased": "4"},
            {"description": "ITEM NOT FOUND"},
            {"barcode": "", "description": None},
            userId="u1",
            rewardsReceiptStatus="accepted",
            totalSpent="20.00",
            dateScanned=FEB_10,
            purchaseDate=FEB_10,
        ),
        make_receipt(
            "r4",
            {"barcode": "300", "finalPrice": "50.00", "quantityPurchased": 2},
            {"barcode": "100", "finalPrice": None},
            {"barcode": "200", "finalPrice": "1.00"},
            userId="u9",
            rewardsReceiptStatus="FINISHED",
            totalSpent="100.00",
            dateScanned=FEB_10,
        ),
        make_receipt(
            "r5",
            userId="u2",
            rewardsReceiptStatus="REJECTED",
            purchasedItemCount=None,
            rewardsReceiptItemList=None,
        ),
        make_receipt(
            "r6", {"barcode": "999"}, userId="u2", rewardsReceiptStatus="FINISHED"
        ),
        make_receipt("r7", {"barcode": "100"}, userId="u1", totalSpent="n/a"),
        {"userId": "u1", "totalSpent": "1.00"},
    ],
}

USERS = [
    ("u1", "WI", date(2021, 1, 1), date(2021, 1, 31), "CONSUMER", True),
    ("u2", None, date(2020, 1, 1), None, "", False),
    ("u3", None, None, None, "STAFF", None),
]
BRANDS = [
    ("b1", "100", "ACORN", "Baking", "BAKING", "c1", True, "Acorn"),
    ("b2", "200", None, None, None, None, False, "Birch"),
    ("b3", "200", None, None, None, None, False, "Birch"),
    ("b4", "300", None, None, None, None, False, "Cedar"),
]
# Omits bonus_reason and the four review dates, which are null in every row.
RECEIPTS = [
    ("r1", "u1", 5, date(2021, 1, 15), 5.0, date(2021, 1, 15), 3, "Accepted", 10.0),
    ("r2", "u2", 0, date(2021, 2, 1), 0.0, date(2021, 1, 31), 0, "REJECTED", 36.0),
    ("r3", "u1", 0, date(2021, 2, 10), 0.0, date(2021, 2, 10), 0, "accepted", 20.0),
    ("r4", "u9", 0, date(2021, 2, 10), 0.0, None, 0, "FINISHED", 100.0),
    ("r5", "u2", 0, None, 0.0, None, 0, "REJECTED", 0.0),
    ("r6", "u2", 0, None, 0.0, None, 0, "FINISHED", 0.0),
]
# Omits item_id.
ITEMS = [
    ("r1", "100", "Flour", 2.5, 2.0, 2),
    ("r1", "200", "", 0.0, 6.0, 1),
    ("r2", "100", "", 0.0, 1.0, 1),
    ("r2", "200", "", 0.0, 10.0, 2),
    ("r2", "300", "", 0.0, 9.0, 1),
    ("r3", "100", "", 0.0, 5.0, 4),
    ("r3", None, "ITEM NOT FOUND", 0.0, 0.0, 1),
    ("r3", "", None, 0.0, 0.0, 1),
    ("r4", "300", "", 0.0, 50.0, 2),
    ("r6", "999", "", 0.0, 0.0, 1),
]


def make_example_exports(spark: SparkSession, **extra_lines: list) -> Exports:
    return {
        source: make_lines_df(spark, documents + extra_lines.get(source, []))
        for source, documents in DOCUMENTS.items()
    }


def write_lines(path: Path, documents: list) -> str:
    path.write_text(
        "".join(f"{as_line(document)}\n" for document in documents), encoding="utf-8"
    )
    return str(path)
