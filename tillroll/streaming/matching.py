"""Stream-stream joins of order lines and orders, with no limit on the delay between the two.

The jobs consume a single combined stream built by ``feeds.union_streams``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, line_cents
from tillroll.operators.lookup import KeyFilter
from tillroll.plans.sales import LINE_COLUMNS, ORDER_COLUMNS
from tillroll.runtime import run_concurrently
from tillroll.sources.schemas import ARRIVAL_TIME
from tillroll.streaming.base import DeduplicationState, StreamJob
from tillroll.streaming.feeds import split_lines_and_orders
from tillroll.warehouse.tables import AppendTable, UpsertTable

MATCH_MINUTES = 60
ORDER_MISSING = "order_missing"
OUT_OF_TIME = "out_of_time"


class _LineOrderJoinJob(StreamJob):
    line_columns: tuple[str, ...]
    order_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = DeduplicationState(
            spark, self.folder, "order_items", self.line_columns
        )
        self.orders = DeduplicationState(
            spark, self.folder, "store_orders", self.order_columns
        )

    def _affected_lines(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new lines (flagged ``new``) and earlier lines whose order arrived in this batch.

        Lines are left-joined to their order's columns, including ``order_recorded_at``; ``has_order`` flags
        a match. A line is returned with its order in exactly one batch.
        """
        order_filter = KeyFilter(batch_df, "order_id")

        def update_and_read_state(
            state: DeduplicationState, incoming_df: DataFrame
        ) -> DataFrame:
            new_df = state.admit(batch_id, incoming_df, order_filter).withColumn(
                "new", F.lit(True)
            )
            return new_df.unionByName(
                state.read(batch_id, order_filter).withColumn("new", F.lit(False))
            )

        join_sides = zip(
            (self.lines, self.orders), split_lines_and_orders(batch_df), strict=True
        )
        tasks = {
            state: partial(update_and_read_state, state, incoming_df)
            for state, incoming_df in join_sides
        }
        lines, orders = run_concurrently(self.spark, tasks).values()
        orders = orders.withColumnsRenamed(
            {"new": "order_new", ARRIVAL_TIME: "order_recorded_at"}
        )
        return (
            lines.join(orders, "order_id", "left")
            .filter(F.col("new") | F.col("order_new"))
            .withColumn("has_order", F.col("order_new").isNotNull())
        )


class SalesFact(_LineOrderJoinJob):
    """Maintains the sales fact table, with one row per order line whose order has arrived."""

    name = "sales_fact"
    line_columns = LINE_COLUMNS
    order_columns = ORDER_COLUMNS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            order_item_id bigint, order_id bigint, product_id bigint, customer_id bigint, store_id bigint,
            order_date date, order_channel string, quantity int, unit_price double, revenue double
        """
        self.fact = AppendTable(spark, self.folder, "fact", schema, "order_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        matched_lines = self._affected_lines(batch_df, batch_id).filter("has_order")
        self.fact.append(
            batch_id, matched_lines.withColumn("revenue", from_cents(line_cents()))
        )

    def read(self) -> DataFrame:
        return self.fact.read()


class UnmatchedLines(_LineOrderJoinJob):
    """Maintains alerts for lines whose order was not recorded within an hour of the line.

    An unmatched line raises an alert immediately, so none are left pending when the streams end. If the
    order arrives later, the alert is either cleared or finalized with the reason ``out_of_time``.
    """

    name = "unmatched_lines"
    line_columns = ("order_id", ARRIVAL_TIME)
    order_columns = (ARRIVAL_TIME,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "order_item_id bigint, order_id bigint, recorded_at timestamp_ntz, reason string"
        self.alerts = UpsertTable(
            spark, self.folder, "alerts", schema, ["order_item_id"], "order_item_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        recorded_at = F.col(ARRIVAL_TIME)
        tolerance = F.make_dt_interval(mins=F.lit(MATCH_MINUTES))
        is_within_tolerance = F.col("order_recorded_at").between(
            recorded_at - tolerance, recorded_at + tolerance
        )
        reason = F.when(~F.col("has_order"), ORDER_MISSING).when(
            ~is_within_tolerance, OUT_OF_TIME
        )
        classified_lines = self._affected_lines(batch_df, batch_id).withColumn(
            "reason", reason
        )
        self.alerts.upsert(
            batch_id,
            classified_lines.filter(F.col("reason").isNotNull() | ~F.col("new")),
        )

    def read(self) -> DataFrame:
        return self.alerts.read().filter(F.col("reason").isNotNull())
