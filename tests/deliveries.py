"""Row-by-row builders for test deliveries. All names, addresses and malformed records are synthetic."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import SCHEMAS, get_primary_key

FIRST_DAY = date(2024, 1, 1)
NOON = datetime(2024, 1, 1, 12)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return FIRST_DAY + timedelta(offset)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


class DeliveryBuilder:
    """Builds a delivery's source tables. Each row method appends a row with default values and returns it."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def write(self) -> str:
        for table in SCHEMAS:
            write_rows(self.folder / f"{table}.parquet", table, self.tables[table])
        return str(self.folder)

    def add(self, table: str, **values) -> dict:
        row = {get_primary_key(table): len(self.tables[table]) + 1, **values}
        self.tables[table].append(row)
        return row

    def store(self, store_id: int, **values) -> dict:
        defaults = {
            "store_name": f"Store {store_id}",
            "city": "Alby",
            "state": "North",
            "store_type": "Stand",
        }
        return self.add("stores", **defaults | values, store_id=store_id)

    def product(self, product_id: int, **values) -> dict:
        defaults = {
            "product_name": f"Dish {product_id}",
            "category": "Bowls",
            "unit_price": 1.0,
        }
        return self.add("products", **defaults | values, product_id=product_id)

    def customer(self, customer_id: int, **values) -> dict:
        return self.add(
            "customers", **_CUSTOMER_DEFAULTS | values, customer_id=customer_id
        )

    def order(self, order_date: date | None, **values) -> dict:
        defaults = {
            "customer_id": 1,
            "store_id": 1,
            "order_channel": "Counter",
            "recorded_at": NOON,
        }
        return self.add("store_orders", **defaults | values, order_date=order_date)

    def line(self, order_id: int, **values) -> dict:
        return self.add(
            "order_items",
            **_ORDER_LINE_DEFAULTS | {"recorded_at": NOON} | values,
            order_id=order_id,
        )

    def sale(
        self, order_date: date | None, price: float | None = 1.0, **values
    ) -> dict:
        """Add a single-line order and return the line. ``values`` may set order or order line columns."""
        order_values = {
            name: values.pop(name)
            for name in list(values)
            if name not in _ORDER_LINE_DEFAULTS
        }
        return self.line(
            self.order(order_date, **order_values)["order_id"],
            unit_price=price,
            **values,
        )

    def customer_update(self, customer_id: int, changed_at: datetime, **values) -> dict:
        row = {
            "is_deleted": False,
            **({} if values.get("is_deleted") else _CUSTOMER_DEFAULTS),
            **values,
        }
        return self.add(
            "customer_updates", **row, customer_id=customer_id, changed_at=changed_at
        )

    def correction(
        self, order_item_id: int, order_id: int, changed_at: datetime = NOON, **values
    ) -> dict:
        row = {
            "is_deleted": False,
            **({} if values.get("is_deleted") else _ORDER_LINE_DEFAULTS),
            **values,
        }
        ids = {"order_item_id": order_item_id, "order_id": order_id}
        return self.add("order_item_updates", **row, **ids, changed_at=changed_at)

    def upload(self, source_table: str, raw_line: str, line_no: int = 2) -> dict:
        source_metadata = {
            "file_name": f"{source_table}.csv",
            "source_table": source_table,
            "line_no": line_no,
        }
        return self.add("csv_lines", **source_metadata, raw_line=raw_line)


_CUSTOMER_DEFAULTS = {
    "first_name": "Ada",
    "last_name": "Moss",
    "email": "ada@post.example",
    "city": "Brill",
    "state": "South",
    "signup_date": FIRST_DAY,
    "membership_type": "None",
}
_ORDER_LINE_DEFAULTS = {
    "product_id": 1,
    "quantity": 1,
    "unit_price": 1.0,
    "line_total": 1.0,
}

# Strings that differ only in case, whitespace or Unicode normalisation, resemble nulls, or sort differently in UTF-16.
EDGE_CASE_TEXTS = (
    "Alby",
    "alby",
    " Alby",
    "",
    "N/A",
    "None",
    "Unknown",
    "ë",
    "e\u0308",
    "Ｚ",
    "🍜",
    'a,"b"',
)

_EDGE_CASE_UPLOADS = {
    "orders": [
        "1,2,3,2024-02-29,Counter",
        "1,NA,,2023-02-29,x",
        '2,2,3,,"a,""b"""',
        '3,"2',
        ",,,,",
        "4,5",
    ],
    "order_items": [
        "1,2,3,-1,2.50,-2.5",
        "1,2,3,2147483648,1,1",
        "2,2,3,1,1e3,1",
        "3,2,3,1,.5,1",
        "x" * 999,
    ],
    "customers": [
        '1,"Ann ""A""",Lee,,NULL, x,2024-01-01,None',
        "2,a,b,c,d,e,2024-1-1,Club",
        '3,a"b,,,,,,',
    ],
}


def build_edge_case_delivery(folder: Path, seed: int = 7) -> DeliveryBuilder:
    """Build a delivery covering the edge cases an export may contain.

    Includes nulls in any optional column, orphaned foreign keys, negative and very large IDs, and tied change
    timestamps. The data is skewed: one customer, one order and the duplicates of one row each account for a
    large share of their table.
    """
    rng = random.Random(seed)
    builder = DeliveryBuilder(folder)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_texts(*columns: str) -> dict:
        return {column: maybe_null(rng.choice(EDGE_CASE_TEXTS)) for column in columns}

    def random_customer() -> dict:
        return random_texts(*_CUSTOMER_DEFAULTS) | {
            "signup_date": maybe_null(day(rng.randrange(-50, 320)))
        }

    def random_line_values() -> dict:
        quantity = rng.choice([-2, 0, 1, 1, 2, 3, 40])
        price = rng.choice([0.0, 0.07, 1.1, 4.35, 19.99])
        total = round(quantity * price, 2) + (rng.random() < 0.1)
        values = {
            "quantity": quantity,
            "unit_price": price,
            "line_total": round(total, 2),
        }
        return {
            name: maybe_null(value)
            for name, value in {"product_id": rng.randrange(14), **values}.items()
        }

    def random_timestamp(days: int) -> datetime:
        return NOON + timedelta(days, minutes=rng.choice([-61, -60, 0, 0, 60, 720]))

    customer_ids = [-(2**63), -5, *range(30), 2**63 - 1]
    for store_id in range(12):
        builder.store(
            store_id, **random_texts("store_name", "city", "state", "store_type")
        )
    for product_id in range(12):
        builder.product(product_id, **random_texts("product_name", "category"))
    for customer_id in customer_ids:
        builder.customer(customer_id, **random_customer())

    skewed_customer_ids = [*customer_ids, 777, *[3] * 15]
    for _ in range(300):
        offset = rng.choice([rng.randrange(100), rng.randrange(130, 300), 299])
        order = builder.order(
            maybe_null(day(offset)),
            customer_id=maybe_null(rng.choice(skewed_customer_ids)),
            store_id=maybe_null(rng.randrange(13)),
            recorded_at=random_timestamp(offset + rng.choice([0, 0, 0, 100])),
            **random_texts("order_channel"),
        )
        for _ in range(250 if order["order_id"] == 5 else rng.randrange(4)):
            order_id = rng.choice([order["order_id"]] * 30 + [9999])
            builder.line(
                order_id,
                recorded_at=random_timestamp(offset + rng.choice([0, 0, 0, 100])),
                **random_line_values(),
            )
    builder.order(day(303))

    for _ in range(120):
        change = (
            {"is_deleted": True}
            if rng.random() < 0.2
            else rng.choice([{}, random_customer()])
        )
        builder.customer_update(
            rng.choice([*skewed_customer_ids, 500, 501]),
            random_timestamp(rng.randrange(0, 300, 20)),
            **change,
        )
        change = {"is_deleted": True} if rng.random() < 0.2 else random_line_values()
        line_id = rng.choice([1, rng.randrange(1, 60), rng.randrange(5000, 5010)])
        builder.correction(
            line_id, rng.randrange(1, 320), random_timestamp(rng.randrange(2)), **change
        )

    for table in (
        "store_orders",
        "order_items",
        "customer_updates",
        "order_item_updates",
    ):
        rows = builder.tables[table]
        rows += rng.sample(rows, 15) + [rows[2]] * (len(rows) // 3)
        rng.shuffle(rows)
    for source_table, records in _EDGE_CASE_UPLOADS.items():
        for line_no, raw_line in enumerate(
            ["a header", *records, "", "a header"], start=1
        ):
            builder.upload(source_table, raw_line, line_no)
    for start in range(-20, 340, 15):
        dates = {
            "first_day": maybe_null(day(start)),
            "last_day": maybe_null(day(start + rng.choice([-3, 0, 30, 30, 9000]))),
        }
        offer = builder.add(
            "offers",
            **random_texts("offer_name"),
            category=rng.choice([None, *EDGE_CASE_TEXTS[:4]]),
            **dates,
        )
        for _ in range(rng.randrange(8)):
            builder.add(
                "offer_stores",
                offer_id=offer["offer_id"],
                store_id=maybe_null(rng.randrange(14)),
            )
    return builder
