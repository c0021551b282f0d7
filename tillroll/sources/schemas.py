"""Schemas of the order system's tables. The first column of each is its primary key."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_COUNT = IntegerType()
_MONEY = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACCOUNT_FIELDS = dict(
    first_name=_TEXT,
    last_name=_TEXT,
    email=_TEXT,
    city=_TEXT,
    state=_TEXT,
    signup_date=_DATE,
    membership_type=_TEXT,
)
_LINE_FIELDS = dict(
    order_id=_ID, product_id=_ID, quantity=_COUNT, unit_price=_MONEY, line_total=_MONEY
)

SCHEMAS = {
    "stores": _build_schema(
        store_id=_ID,
        store_name=_TEXT,
        city=_TEXT,
        state=_TEXT,
        store_type=_TEXT,
        opened_date=_DATE,
    ),
    "products": _build_schema(
        product_id=_ID, product_name=_TEXT, category=_TEXT, unit_price=_MONEY
    ),
    "customers": _build_schema(customer_id=_ID, **_ACCOUNT_FIELDS),
    "store_orders": _build_schema(
        order_id=_ID,
        customer_id=_ID,
        store_id=_ID,
        order_date=_DATE,
        order_channel=_TEXT,
        recorded_at=_TIME,
    ),
    "order_items": _build_schema(order_item_id=_ID, **_LINE_FIELDS, recorded_at=_TIME),
    "customer_updates": _build_schema(
        update_id=_ID,
        customer_id=_ID,
        changed_at=_TIME,
        is_deleted=_FLAG,
        **_ACCOUNT_FIELDS
    ),
    "order_item_updates": _build_schema(
        update_id=_ID,
        order_item_id=_ID,
        changed_at=_TIME,
        is_deleted=_FLAG,
        **_LINE_FIELDS
    ),
    "csv_lines": _build_schema(
        line_id=_ID, file_name=_TEXT, source_table=_TEXT, line_no=_COUNT, raw_line=_TEXT
    ),
    "offers": _build_schema(
        offer_id=_ID, offer_name=_TEXT, category=_TEXT, first_day=_DATE, last_day=_DATE
    ),
    "offer_stores": _build_schema(offer_id=_ID, store_id=_ID),
}

SOURCE_TABLES = ("stores", "products", "customers", "store_orders", "order_items")

# Ingestion timestamp added by head office; files uploaded by the stores do not include it.
ARRIVAL_TIME = "recorded_at"

# Table names used by the stores, where they differ from ours.
TABLE_ALIASES = {"store_orders": "orders"}

# Null tokens that are valid values in specific columns: non-members have the tier "None".
NULL_TOKEN_EXCEPTIONS = {"membership_type": ("None",)}


def get_primary_key(table: str) -> str:
    return SCHEMAS[table].names[0]


def business_fields(table: str) -> list[StructField]:
    """Return the fields required in the table's CSV files: all except the ingestion timestamp."""
    return [field for field in SCHEMAS[table] if field.name != ARRIVAL_TIME]
