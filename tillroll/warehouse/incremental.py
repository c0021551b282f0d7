"""Incremental loading of the sales fact table, one arrival quarter at a time."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.measures import total
from tillroll.functions.money import from_cents, line_cents
from tillroll.operators.lookup import KeyFilter
from tillroll.plans.sales import (
    LINE_COLUMNS,
    deduplicate_orders_for_skew_join,
    deduplicate_lines,
)
from tillroll.runtime import run_concurrently
from tillroll.sources.files import scratch_folder
from tillroll.sources.schemas import ARRIVAL_TIME
from tillroll.sources.sinks import write_table
from tillroll.warehouse.tables import AppendTable

LOADED = "loaded"
WAITING = "waiting"
UNDATED = "undated"

_BATCH_LINE_COLUMNS = ["order_item_id", *LINE_COLUMNS, "batch_start"]
_SCHEMA = """
    order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double,
    customer_id bigint, store_id bigint, order_date date, batch_start date, status string
"""


class IncrementalFact:
    """Sales fact table that loads each line as soon as both the line and its order have arrived.

    Each batch atomically commits its loaded lines, its waiting lines and its quarter's checksum, so they stay
    consistent after a failure. Duplicates share an arrival time and therefore fall in the same quarter.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = AppendTable(
            spark, folder, "fact_sales_by_arrival", _SCHEMA, "order_id"
        )

    def catch_up(
        self, lines: DataFrame, orders: DataFrame, today: date | None = None
    ) -> None:
        """Load each ``recorded_at`` quarter that is new or has new rows, oldest first.

        Quarters are never finalized: whenever a checksum changes, the lines not yet stored are appended.
        If ``today`` is given, its quarter and all later ones are deferred to a future run.
        """
        loaded_checksums = self.table.note()
        batch_start = F.col("batch_start")
        quarters = _collect_quarter_stats(lines, orders, today)
        pending = [
            quarter
            for quarter in quarters
            if loaded_checksums.get(str(quarter.start)) != quarter.checksum
        ]
        if not pending:
            return
        high_water_mark = max(
            map(date.fromisoformat, loaded_checksums), default=pending[0].start
        )
        with scratch_folder(self.spark) as staging_folder:
            lines, orders = self._staged(
                lines, orders, [quarter.start for quarter in pending], staging_folder
            )
            for start, checksum, min_order_id, max_order_id in pending:
                # Waiting lines were already checked against other quarters' orders, so only new lines need those.
                has_arrived = (batch_start != start) & (
                    batch_start <= max(start, high_water_mark)
                )
                is_candidate = has_arrived & F.col("order_id").between(
                    min_order_id, max_order_id
                )
                candidate_orders = orders.filter(batch_start == start).union(
                    orders.filter(is_candidate)
                )
                loaded_checksums[str(start)] = checksum
                self._load(
                    lines.filter(batch_start == start),
                    candidate_orders,
                    loaded_checksums,
                )

    def waiting(self) -> DataFrame:
        """Return the lines whose order has not arrived. ``batch_start`` is the line's own arrival quarter."""
        latest_batch_id = self.table.next_batch() - 1
        df = (
            self.table.read_batch(latest_batch_id)
            if latest_batch_id >= 0
            else self.table.read()
        )
        return df.filter(F.col("status") == WAITING).select(_BATCH_LINE_COLUMNS)

    def read(self) -> DataFrame:
        """Return the loaded lines. ``batch_start`` is the later of the line's and the order's arrival quarters."""
        return self.table.read().filter(F.col("status") == LOADED).drop("status")

    def monthly_totals(self) -> DataFrame:
        """Return line counts and revenue by load quarter and order month."""
        return (
            self.read()
            .groupBy("batch_start", month_start("order_date").alias("order_month"))
            .agg(
                F.count("*").alias("lines"),
                from_cents(total(line_cents())).alias("revenue"),
            )
        )

    def _staged(
        self, lines: DataFrame, orders: DataFrame, pending: list[date], folder: str
    ) -> list[DataFrame]:
        """Stage and return the lines and orders still needed, deduplicated and partitioned by quarter."""
        is_pending = _arrival_quarter().isin(pending)
        new_lines = lines.filter(is_pending)
        required_orders = orders.filter(is_pending)
        deduplicated_lines = deduplicate_lines(
            new_lines, *LINE_COLUMNS, _arrival_quarter()
        )
        if self.table.next_batch():
            order_filter = KeyFilter(new_lines, "order_id")
            deduplicated_lines = deduplicated_lines.join(
                self.table.read(near=order_filter), "order_item_id", "left_anti"
            )
            required_orders = required_orders.union(
                order_filter.narrow(orders.filter(~is_pending))
            )
        tables = {
            "lines": deduplicated_lines,
            "orders": deduplicate_orders_for_skew_join(
                required_orders,
                "customer_id",
                "store_id",
                "order_date",
                _arrival_quarter(),
            ),
        }
        write = partial(write_table, folder=folder, partition_by=("batch_start",))
        tasks = {name: partial(write, df, name=name) for name, df in tables.items()}
        return list(run_concurrently(self.spark, tasks).values())

    def _load(
        self, lines: DataFrame, orders: DataFrame, loaded_checksums: dict[str, str]
    ) -> None:
        status = F.when(F.col("order_date").isNull(), UNDATED).otherwise(LOADED)
        joined_df = (
            lines.select(_BATCH_LINE_COLUMNS)
            .union(self.waiting())
            .join(
                orders.withColumnRenamed("batch_start", "ordered").withColumn(
                    "status", status
                ),
                "order_id",
                "left",
            )
            .fillna(WAITING, "status")
            .withColumn("batch_start", F.greatest("batch_start", "ordered"))
        )
        self.table.append(self.table.next_batch(), joined_df, note=loaded_checksums)


def _arrival_quarter() -> Column:
    return F.trunc(ARRIVAL_TIME, "quarter").alias("batch_start")


def _collect_quarter_stats(
    lines: DataFrame, orders: DataFrame, today: date | None
) -> list[Row]:
    """Return one row per quarter, oldest first, with a checksum of its IDs and its lines' min and max order ID."""
    combined_df = lines.unionByName(orders, allowMissingColumns=True).withColumn(
        "start", _arrival_quarter()
    )
    if today:
        combined_df = combined_df.filter(
            F.col("start") < F.trunc(F.lit(today), "quarter")
        )
    checksum = (
        F.sum(F.xxhash64("order_item_id", "order_id").cast("decimal(20)"))
        .cast("string")
        .alias("checksum")
    )
    line_order_id = F.when(F.col("order_item_id").isNotNull(), F.col("order_id"))
    by_quarter = combined_df.dropna(subset="start").groupBy("start")
    return sorted(
        by_quarter.agg(checksum, F.min(line_order_id), F.max(line_order_id)).collect()
    )
