"""Persistent tables that ingest deliveries and apply a change data capture (CDC) feed.

Each row records the change that wrote it, and deleted rows are kept as tombstones. A change is applied only
if it is newer than the recorded one, so events may be duplicated, late or out of order. A delivery never
reverts a CDC change, and rows missing from a delivery are not deleted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, line_cents
from tillroll.operators.lookup import KeyFilter, BitmapKeyFilter, split_by_key_bitmap
from tillroll.operators.ordering import latest_per_key
from tillroll.plans.sales import (
    LINE_COLUMNS,
    repartition_by_order,
    deduplicate_orders_for_skew_join,
    estimate_order_partitions,
    deduplicate_lines,
)
from tillroll.plans.star import dim_customer
from tillroll.runtime import materialize
from tillroll.sources.files import scratch_folder
from tillroll.sources.sinks import write_table
from tillroll.warehouse.tables import UpsertTable

SEQUENCE_COLUMNS = ["changed_at", "update_id"]

_CHANGE_SCHEMA = "changed_at timestamp_ntz, update_id bigint, is_deleted boolean"
_CHANGE_COLUMNS = [*SEQUENCE_COLUMNS, "is_deleted"]


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, breaking timestamp ties by the highest ``update_id``."""
    return latest_per_key(changes, [key], SEQUENCE_COLUMNS)


def filter_newer_changes(changes: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Return the changes that are newer than the one already applied to their key, if any."""
    sequence = F.struct(*SEQUENCE_COLUMNS)
    joined_df = changes.join(
        applied.select(key, sequence.alias("applied")), key, "left"
    )
    return joined_df.filter(
        F.col("applied").isNull() | (sequence > F.col("applied"))
    ).drop("applied")


def filter_new_or_changed(
    df: DataFrame, existing: DataFrame, key: str, protected: Column | bool = False
) -> DataFrame:
    """Return the rows that have a new key or differ from an existing row that is not ``protected``."""
    row_struct = F.struct(*df.columns)
    previous_df = existing.select(
        key, row_struct.alias("before"), F.lit(protected).alias("protected")
    )
    should_skip = F.col("protected").eqNullSafe(True) | row_struct.eqNullSafe(
        F.col("before")
    )
    return df.join(previous_df, key, "left").filter(~should_skip).select(df.columns)


class _CdcTable:
    def __init__(
        self, spark: SparkSession, folder: str, name: str, key: str, columns: str
    ):
        self.key = key
        self.table = UpsertTable(
            spark,
            folder,
            name,
            f"{key} bigint, {columns}, {_CHANGE_SCHEMA}",
            [key],
            key,
        )

    def read(self, near: KeyFilter | None = None) -> DataFrame:
        """Return non-deleted rows with the ``changed_at`` and ``last_update_id`` of their last applied change."""
        active_df = (
            self.table.read(near=near).filter(~F.col("is_deleted")).drop("is_deleted")
        )
        return active_df.withColumnRenamed("update_id", "last_update_id")

    def _store(self, df: DataFrame) -> None:
        self.table.upsert(self.table.next_batch(), df)

    def _newer(self, changes: DataFrame) -> DataFrame:
        # CDC changes always override delivered rows, so only rows written by a change need to be compared.
        applied = self.table.read(near=KeyFilter(changes, self.key)).filter(
            F.col("update_id").isNotNull()
        )
        return filter_newer_changes(
            get_latest_changes(changes, self.key), applied, self.key
        )


class CustomerDimension(_CdcTable):
    """Customer dimension holding each customer's current values (SCD Type 1)."""

    def __init__(self, spark: SparkSession, folder: str):
        columns = "name string, city string, state string, membership_type string, signup_date date"
        super().__init__(spark, folder, "dim_customer_current", "customer_id", columns)

    def load(self, customers: DataFrame) -> None:
        """Upsert new or changed customers from a delivery without overwriting rows written by CDC."""
        df = dim_customer(customers)
        if self.table.next_batch():
            df = filter_new_or_changed(
                df,
                self.table.read(),
                self.key,
                protected=F.col("update_id").isNotNull(),
            )
        self._store(_with_default_cdc_columns(df))

    def merge(self, updates: DataFrame) -> None:
        """Atomically apply the inserts, updates and deletes from ``customer_updates`` rows."""
        self._store(self._newer(dim_customer(updates, *_CHANGE_COLUMNS)))


class CorrectedFact(_CdcTable):
    """Sales fact table with corrections, voids and inserts of missing lines applied."""

    name = "fact_sales_corrected"
    # Lookup columns that ``_linked`` adds to each line, with their types.
    links = {"has_order": "boolean", "store_id": "bigint", "order_date": "date"}

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame):
        line_schema = "order_id bigint, product_id bigint, quantity int, unit_price double, line_total double"
        columns = ", ".join([line_schema, *map(" ".join, self.links.items())])
        super().__init__(spark, folder, self.name, "order_item_id", columns)
        self.orders = orders

    def load(self, lines: DataFrame, increment: bool = False) -> None:
        """Insert newly delivered lines and backfill the lookup columns of existing lines from late-arriving data.

        ``increment`` selects a cheaper plan for deliveries that do not repeat the history; the result is the same.
        """
        if not self.table.next_batch():
            n_partitions = estimate_order_partitions(lines, self.orders)
            new = _with_default_cdc_columns(
                deduplicate_lines(
                    repartition_by_order(lines, n_partitions), *LINE_COLUMNS
                )
            )
            self._store(self._linked(new, self.orders, n_partitions))
            return
        existing = self.table.read()
        links = F.struct(*self.links)
        new = _with_default_cdc_columns(self._unseen(lines, existing, increment))
        unlinked = existing.filter(~F.col("is_deleted") & self._is_unlinked()).select(
            *new.columns, links.alias("was")
        )
        with scratch_folder(self.table.spark) as staging_dir:
            # Stage the candidates: they are reused, and computing them scans both the delivery and the fact table.
            candidates = write_table(
                new.unionByName(unlinked, allowMissingColumns=True),
                staging_dir,
                "candidates",
            )
            orders = self._orders_near(BitmapKeyFilter(candidates, "order_id"))
            self._store(
                self._linked(candidates, orders).filter(~links.eqNullSafe(F.col("was")))
            )

    def merge(self, updates: DataFrame) -> None:
        """Atomically apply the inserts, updates and deletes from ``order_item_updates`` rows."""
        orders = self._orders_near(BitmapKeyFilter(updates, "order_id"))
        self._store(self._linked(self._newer(updates), orders))

    def _unseen(
        self, lines: DataFrame, existing: DataFrame, increment: bool
    ) -> DataFrame:
        """Return the deduplicated lines that are not yet stored.

        For nearly all other lines, at most the ID column is shuffled.
        """
        if increment:
            pruned_df = self.table.read(near=BitmapKeyFilter(lines, self.key))
            return deduplicate_lines(
                lines.dropna(subset=self.key).join(pruned_df, self.key, "left_anti"),
                *LINE_COLUMNS,
            )
        # Force a sort-merge join: size estimates based on the compressed files make millions of stored IDs
        # look small enough to broadcast.
        new_ids = materialize(
            lines.select(self.key).join(existing.hint("merge"), self.key, "left_anti")
        )
        candidates, _ = split_by_key_bitmap(lines, new_ids, self.key)
        return deduplicate_lines(candidates, *LINE_COLUMNS).join(
            new_ids.distinct(), self.key, "left_semi"
        )

    def _orders_near(self, key_filter: KeyFilter) -> DataFrame:
        return key_filter.narrow(self.orders)

    def _is_unlinked(self) -> Column:
        return ~F.col("has_order")

    def _linked(
        self, lines: DataFrame, orders: DataFrame, n_partitions: int | None = None
    ) -> DataFrame:
        """Left-join lines to orders to add the ``links`` columns, and compute ``line_total``.

        If the lines are already partitioned by order, pass ``n_partitions`` to co-partition the orders.
        """
        order_columns = [name for name in self.links if name in orders.columns]
        if n_partitions:
            orders = orders.repartition(n_partitions, "order_id")
        joined_df = lines.join(
            deduplicate_orders_for_skew_join(orders, *order_columns).withColumn(
                "has_order", F.lit(True)
            ),
            "order_id",
            "left",
        )
        return joined_df.fillna({"has_order": False}).withColumn(
            "line_total", from_cents(line_cents())
        )


def _with_default_cdc_columns(df: DataFrame) -> DataFrame:
    null = F.lit(None)
    return df.withColumns(
        {
            "changed_at": null.cast("timestamp_ntz"),
            "update_id": null.cast("long"),
            "is_deleted": F.lit(False),
        }
    )
