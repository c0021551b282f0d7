"""An incrementally maintained star schema that makes later deliveries and corrections visible to analysts."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, month_start
from tillroll.functions.text import or_unknown
from tillroll.operators.lookup import KeyFilter, BitmapKeyFilter
from tillroll.plans import marts, star
from tillroll.plans.sales import (
    ORDER_COLUMNS,
    repartition_by_order,
    line_measures,
    aggregate_sales_with_order_count,
    aggregate_sales,
    unique_orders,
)
from tillroll.runtime import materialize, run_concurrently
from tillroll.warehouse.load import FACT
from tillroll.warehouse.merges import CorrectedFact, filter_new_or_changed
from tillroll.warehouse.tables import UpsertTable

ORDERS = "orders"

# Tables referenced by the fact table. The first column of each is its primary key.
_SCHEMAS = {
    "dim_customer": """
        customer_id bigint, name string, city string, state string, membership_type string, signup_date date
    """,
    "dim_store": "store_id bigint, store_name string, city string, state string, store_type string",
    "dim_product": "product_id bigint, product_name string, category string, unit_price double",
    "dim_date": "date_id int, calendar_date date, day int, month int, quarter int, year int, day_of_week int",
    ORDERS: "order_id bigint, customer_id bigint, store_id bigint, order_date date, order_channel string",
}
_KEYED_DIMENSIONS = ("customer", "store", "product")
# Referenced tables that grow with sales volume, mapped to their source tables.
_INCREMENTAL_SOURCES = {"dim_customer": "customers", ORDERS: "store_orders"}


class Warehouse:
    """The four dimensions, the orders table and the fact table, stored in one folder.

    Each change is written to all tables under one batch ID. The fact table commits last and every table is
    read as of its latest batch, so an interrupted change is never visible and is safe to rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables = {}
        for name, schema in _SCHEMAS.items():
            key = schema.split()[0]
            self._tables[name] = UpsertTable(spark, folder, name, schema, [key], key)

    def tables(self, near: KeyFilter | None = None) -> dict[str, DataFrame]:
        """Return a consistent snapshot of all tables, keyed by name. ``near`` prunes the fact table by line ID."""
        fact = self._fact()
        return {
            **self._referenced(before=fact.table.next_batch()),
            FACT: fact.read(near),
        }

    def load(
        self, source_tables: Mapping[str, DataFrame], increment: bool = False
    ) -> None:
        """Load the five source tables. Reloading existing rows is a no-op and does not revert corrections.

        Set ``increment`` if the customers, orders and lines do not repeat the history and are cheap to read.
        They are then compared only with the existing rows looked up by their IDs; the result is the same.
        """
        batch_id = self._fact().table.next_batch()
        existing = self._referenced(before=batch_id)
        orders = source_tables["store_orders"]
        if increment:
            for name, source in _INCREMENTAL_SOURCES.items():
                table = self._tables[name]
                existing[name] = table.read(
                    batch_id,
                    near=BitmapKeyFilter(source_tables[source], table.bucket_by),
                )
        dates = orders.select("order_date").union(
            existing["dim_date"].select("calendar_date")
        )
        incoming = {
            "dim_customer": star.dim_customer(source_tables["customers"]),
            "dim_store": star.dim_store(source_tables["stores"]),
            "dim_product": star.dim_product(source_tables["products"]),
            "dim_date": star.dim_date(dates),
            ORDERS: unique_orders(repartition_by_order(orders)),
        }
        writes = {
            name: partial(
                table.upsert,
                batch_id,
                filter_new_or_changed(incoming[name], existing[name], table.bucket_by),
                redo=True,
            )
            for name, table in self._tables.items()
        }
        run_concurrently(self.spark, writes)
        self._fact(linked_before=batch_id + 1).load(
            source_tables["order_items"], increment
        )

    def correct(self, updates: DataFrame) -> None:
        """Atomically apply ``order_item_updates`` rows to the fact table."""
        batch_id = self._fact().table.next_batch()
        existing = self._referenced(before=batch_id)
        for name, table in self._tables.items():
            # An interrupted load may have written this batch. Clear it so that this commit does not expose it.
            if table.is_finished(batch_id):
                table.upsert(batch_id, existing[name].limit(0), redo=True)
        self._fact(linked_before=batch_id).merge(updates)

    def marts(self) -> dict[str, DataFrame]:
        """Build the three data marts, keyed by name, using only the stored tables."""
        tables = self.tables()
        # Reading the fact merges its layers, and counting orders needs a full shuffle. Do both once for all marts.
        aggregates = materialize(_aggregate_for_marts(tables[FACT]))
        order_totals = aggregates.filter(F.isnull("product_id"))
        return {
            "store_month_revenue": marts.store_month_revenue(
                order_totals, tables["dim_store"], counted_in="orders"
            ),
            "top_products_by_revenue": marts.top_products(
                aggregates, tables["dim_product"], summed=True
            ),
            "revenue_by_channel": marts.revenue_by_channel(
                order_totals, counted_in="orders"
            ),
        }

    def _fact(self, linked_before: int | None = None) -> "_KeyedFact":
        return _KeyedFact(self.spark, self.folder, self._tables, linked_before)

    def _referenced(self, before: int) -> dict[str, DataFrame]:
        return {name: table.read(before) for name, table in self._tables.items()}


def _aggregate_for_marts(fact: DataFrame) -> DataFrame:
    """Aggregate sales by product and by store, month and channel (with a null ``product_id``) in one pass.

    Each line is counted once for its order and once for its product, where present. Only order rows have a
    channel, which distinguishes the two grains without widening the per-order rows as grouping sets would.
    """
    order_columns = ["store_id", "order_date", "order_channel"]
    matched_order_id = F.when(F.col("has_order"), F.col("order_id"))
    lines = fact.withColumns(
        {"order_id": matched_order_id, "order_channel": or_unknown("order_channel")}
    )
    unpivoted_df = lines.unpivot(
        [*order_columns, "quantity", "unit_price"],
        ["order_id", "product_id"],
        "key",
        "id",
    )
    order_attributes = [
        F.when(F.col("key") == "order_id", F.col(name)).alias(name)
        for name in order_columns
    ]
    sales = aggregate_sales(
        unpivoted_df.dropna(subset="id").select(
            "id", *order_attributes, *line_measures()
        ),
        "id",
        *order_columns,
    )
    product_id = F.when(F.isnull("order_channel"), F.col("id")).alias("product_id")
    return aggregate_sales_with_order_count(
        sales,
        product_id,
        "store_id",
        month_start("order_date").alias("order_date"),
        "order_channel",
    )


class _KeyedFact(CorrectedFact):
    """Fact table with a foreign key per dimension. Source IDs are kept so that missing keys can be resolved later.

    Lines are joined to the ``referenced`` tables as they were prior to batch ``before``.
    """

    name = FACT
    links = {
        **CorrectedFact.links,
        "customer_id": "bigint",
        "order_channel": "string",
        **{f"{name}_key": "bigint" for name in _KEYED_DIMENSIONS},
        "date_key": "int",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        referenced: Mapping[str, UpsertTable],
        before: int | None,
    ):
        super().__init__(
            spark, folder, None if before is None else referenced[ORDERS].read(before)
        )
        self.referenced, self.before = referenced, before

    def _orders_near(self, order_filter: KeyFilter) -> DataFrame:
        return self.referenced[ORDERS].read(self.before, near=order_filter)

    def _is_unlinked(self) -> Column:
        is_unresolved = (
            F.col(f"{name}_id").isNotNull() & F.col(f"{name}_key").isNull()
            for name in _KEYED_DIMENSIONS
        )
        return reduce(or_, is_unresolved, super()._is_unlinked())

    def _linked(
        self, lines: DataFrame, orders: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        customers, stores, products = (
            self.referenced[f"dim_{name}"].read(self.before)
            for name in _KEYED_DIMENSIONS
        )
        orders_with_keys = star.with_order_foreign_keys(
            orders.select("order_id", *ORDER_COLUMNS), stores, customers
        )
        sales = (
            super()
            ._linked(lines, orders_with_keys, num_partitions)
            .withColumn("date_key", date_key("order_date"))
        )
        return star.with_foreign_key(sales, products, "product")
