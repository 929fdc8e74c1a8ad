"""Schemas of the four warehouse tables: columns, types, primary keys and string length limits."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``max_length`` is in code points; ``None`` means unlimited."""

    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)


USERS = TableSpec(
    "users",
    (
        ColumnSpec("user_id", "string", 50),
        ColumnSpec("state", "string", 10),
        ColumnSpec("created_date", "date"),
        ColumnSpec("last_login", "date"),
        ColumnSpec("role", "string", 20),
        ColumnSpec("active", "boolean"),
    ),
)

BRANDS = TableSpec(
    "brands",
    (
        ColumnSpec("brand_id", "string", 50),
        ColumnSpec("barcode", "string", 100),
        ColumnSpec("brand_code", "string", 100),
        ColumnSpec("category", "string", 100),
        ColumnSpec("category_code", "string", 100),
        ColumnSpec("cpg_id", "string", 50),
        ColumnSpec("top_brand", "boolean"),
        ColumnSpec("name", "string", 255),
    ),
)

RECEIPTS = TableSpec(
    "receipts",
    (
        ColumnSpec("receipt_id", "string", 50),
        ColumnSpec("user_id", "string", 50),
        ColumnSpec("bonus_points_earned", "int"),
        ColumnSpec("bonus_reason", "string"),
        ColumnSpec("create_date", "date"),
        ColumnSpec("scanned_date", "date"),
        ColumnSpec("finished_date", "date"),
        ColumnSpec("modify_date", "date"),
        ColumnSpec("points_awarded_date", "date"),
        ColumnSpec("points_earned", "double"),
        ColumnSpec("purchase_date", "date"),
        ColumnSpec("item_count", "int"),
        ColumnSpec("status", "string", 50),
        ColumnSpec("total_spent", "double"),
    ),
)

ITEMS = TableSpec(
    "items",
    (
        ColumnSpec("item_id", "string", 50),
        ColumnSpec("receipt_id", "string", 50),
        ColumnSpec("barcode", "string", 100),
        ColumnSpec("description", "string"),
        ColumnSpec("item_price", "double"),
        ColumnSpec("final_price", "double"),
        ColumnSpec("quantity_purchased", "int"),
    ),
)

TABLES = {spec.name: spec for spec in (USERS, BRANDS, RECEIPTS, ITEMS)}

# The warehouse partitions receipts and items by the receipt's scan month, so merges and monthly
# reports touch few files. Two extra partitions hold receipts without a scan date, and items whose
# receipt was unknown at write time.
SCAN_MONTH = "scan_month"
PARTITIONED_TABLES = ("receipts", "items")
UNDATED_PARTITION = "undated"
UNPLACED_PARTITION = "unplaced"

# Terminal statuses of a receipt review.
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
REVIEW_OUTCOMES = (ACCEPTED, REJECTED)

# Placeholder description that the scanner assigns to unreadable line items.
NOT_FOUND_MARKER = "ITEM NOT FOUND"
