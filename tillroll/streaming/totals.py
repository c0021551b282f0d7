"""Running sales totals from the stream of order lines. Orders, stores and products are static within a run."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_cents, revenue
from tillroll.operators.lookup import KeyFilter
from tillroll.operators.timeseries import next_period_lags
from tillroll.plans.customers import purchase_measures
from tillroll.plans.menu import PERIOD_DAYS, category_totals
from tillroll.plans.sales import (
    LINE_COLUMNS,
    drop_undated,
    deduplicate_orders_for_skew_join,
    known,
    sales_aggregates,
    aggregate_sales,
)
from tillroll.plans.series import STORE
from tillroll.runtime import materialize
from tillroll.streaming.base import DeduplicationState, StreamJob, deduplicate_new_rows
from tillroll.warehouse.tables import AppendTable, UpsertTable

_SALES_SCHEMA = "cents bigint, quantity bigint"


class RunningTotals(StreamJob):
    """Adds each batch's new lines to the stored totals, upserting only the affected keys.

    Lines without a matching order are buffered in ``waiting``. Orders change only when the job is restarted
    with a new delivery, so buffered lines are retried in the first batch of each run.
    """

    keys: tuple[str, ...]
    schema: str
    order_columns: tuple[str, ...] = ("order_date",)
    bucket_by: str | None = None

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame):
        super().__init__(spark, folder)
        self.orders = orders
        self.lines = DeduplicationState(
            spark, self.folder, "order_items", (*LINE_COLUMNS, *self.order_columns)
        )
        self.waiting = AppendTable(
            spark, self.folder, "waiting", self.lines.schema[: 1 + len(LINE_COLUMNS)]
        )
        self.totals = UpsertTable(
            spark, self.folder, "totals", self.schema, self.keys, self.bucket_by
        )
        self._is_first_batch = True

    def may_have_waiting_lines(self) -> bool:
        return (
            self.lines.next_batch() > self.waiting.next_batch()
            or not self.waiting.read().isEmpty()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # If an interrupted batch already committed its lines, defer retrying buffered lines to the next batch.
        should_retry = self._is_first_batch and not self.lines.is_finished(batch_id)
        batch_df = batch_df.select(self.waiting.schema.names)
        if should_retry:
            batch_df, self._is_first_batch = (
                batch_df.union(self.waiting.read(before=batch_id)),
                False,
            )
        order_filter = KeyFilter(batch_df, "order_id")
        new_lines = materialize(
            deduplicate_new_rows(
                batch_df, self.lines.read(batch_id, order_filter), self.lines.key
            )
        )
        matched_lines = new_lines.join(
            deduplicate_orders_for_skew_join(
                order_filter.narrow(self.orders), *self.order_columns
            ),
            "order_id",
        )
        committed_lines = self.lines.append(batch_id, matched_lines)
        self.waiting.append(
            batch_id,
            new_lines.join(committed_lines, self.lines.key, "left_anti"),
            afresh=should_retry,
        )
        self._count(
            drop_undated(committed_lines).withColumn("cents", line_cents()),
            order_filter,
            batch_id,
        )

    @abstractmethod
    def _count(self, lines: DataFrame, order_filter: KeyFilter, batch_id: int) -> None:
        """Update the tables with new lines that have an order date. ``order_filter`` covers their order IDs."""

    def _order_gains(
        self, lines: DataFrame, order_filter: KeyFilter, batch_id: int
    ) -> DataFrame:
        """Aggregate new lines into per-order deltas. ``is_first`` is true only in the batch of an order's first line."""
        group_columns = ("order_id", *self.order_columns)
        previous_lines = self.lines.read(batch_id, order_filter).select(
            *group_columns, F.lit(False).alias("new")
        )
        return (
            lines.withColumn("new", F.lit(True))
            .unionByName(previous_lines, allowMissingColumns=True)
            .groupBy(*group_columns)
            .agg(
                *sales_aggregates(),
                F.bool_or("new").alias("has_gained"),
                F.bool_and("new").alias("is_first"),
            )
            .filter("has_gained")
        )

    def _add(
        self, deltas: DataFrame, batch_id: int, near: KeyFilter | None = None
    ) -> None:
        """Merge deltas (one row per key) into the stored totals, summing numbers and keeping the latest date."""

        def merge_column(name: str, data_type: str) -> Column:
            previous = F.col("before")[name]
            return (
                F.greatest(name, previous)
                if data_type == "date"
                else F.col(name) + F.zeroifnull(previous)
            )

        keys = self.totals.keys
        existing_df = self.totals.read(before=batch_id, near=near)
        merged_columns = {
            name: merge_column(name, data_type)
            for name, data_type in existing_df.drop(*keys).dtypes
        }
        joined_df = deltas.join(
            existing_df.select(*keys, F.struct(*merged_columns).alias("before")),
            keys,
            "left",
        )
        self.totals.upsert(batch_id, joined_df.withColumns(merged_columns))


class DailySales(RunningTotals):
    """Maintains chain-wide daily sales. A late-arriving line updates the totals for its order date."""

    name = "daily_sales"
    keys = ("order_date",)
    schema = f"order_date date, {_SALES_SCHEMA}, orders bigint"

    def read(self) -> DataFrame:
        return self.totals.read().select("order_date", revenue(), "quantity", "orders")

    def _count(self, lines: DataFrame, order_filter: KeyFilter, batch_id: int) -> None:
        by_day = self._order_gains(lines, order_filter, batch_id).groupBy("order_date")
        self._add(
            by_day.agg(*sales_aggregates(), F.count_if("is_first").alias("orders")),
            batch_id,
        )


class CustomerPurchases(RunningTotals):
    """Maintains purchase frequency, spend and latest order date for each identified customer."""

    name = "customer_purchases"
    keys = ("customer_id",)
    schema = f"customer_id bigint, {_SALES_SCHEMA}, orders bigint, last_order_date date"
    order_columns = ("order_date", "customer_id")
    bucket_by = "customer_id"

    def read(self) -> DataFrame:
        measures = [value.alias(name) for name, value in purchase_measures().items()]
        return self.totals.read().select("customer_id", *measures, "last_order_date")

    def _count(self, lines: DataFrame, order_filter: KeyFilter, batch_id: int) -> None:
        deltas = materialize(
            self._order_gains(lines, order_filter, batch_id)
            .filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                *sales_aggregates(),
                F.count_if("is_first").alias("orders"),
                F.max("order_date").alias("last_order_date"),
            )
        )
        self._add(deltas, batch_id, near=KeyFilter(deltas, "customer_id"))


class CategoryWindows(RunningTotals):
    """Maintains sales per category over 30-day sliding windows, one ending on each calendar day.

    Lines are pre-aggregated by day, so only the daily totals are exploded into their 30 windows.
    """

    name = "category_windows"
    keys = ("category", "window_end")
    schema = f"category string, window_end date, {_SALES_SCHEMA}"

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, products: DataFrame
    ):
        super().__init__(spark, folder, orders)
        self.products = products

    def read(self) -> DataFrame:
        return self.totals.read().select(*self.keys, "quantity", revenue())

    def _count(self, lines: DataFrame, order_filter: KeyFilter, batch_id: int) -> None:
        daily_totals = category_totals(lines, self.products).filter(
            F.col("category").isNotNull()
        )
        window_end = F.explode(
            F.sequence("order_date", F.date_add("order_date", PERIOD_DAYS - 1))
        )
        self._add(
            aggregate_sales(
                daily_totals.withColumn("window_end", window_end), *self.keys
            ),
            batch_id,
        )


class StoreFeatures(RunningTotals):
    """Maintains each store's next-day revenue lag features, recomputed whenever its daily totals change."""

    name = "store_features"
    keys = ("store_id", "order_date")
    schema = f"store_id bigint, order_date date, {_SALES_SCHEMA}"
    order_columns = keys

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, stores: DataFrame
    ):
        super().__init__(spark, folder, orders)
        self.stores = STORE.described(stores)
        lag_schema = ", ".join(f"{name} double" for name in STORE.lags.names)
        schema = f"store_id bigint, last_sale_date date, {lag_schema}"
        self.features = UpsertTable(
            spark, self.folder, "features", schema, ["store_id"]
        )

    def read(self) -> DataFrame:
        return known(self.features.read(), self.stores, "store_id")

    def _count(self, lines: DataFrame, order_filter: KeyFilter, batch_id: int) -> None:
        self._add(
            aggregate_sales(lines.dropna(subset="store_id"), *self.keys), batch_id
        )
        changed_stores = self.totals.read_batch(batch_id).select("store_id").distinct()
        daily_totals = known(self.totals.read(), changed_stores, "store_id").withColumn(
            "revenue", revenue()
        )
        self.features.upsert(
            batch_id, next_period_lags(daily_totals, STORE.lags, ["store_id"])
        )
