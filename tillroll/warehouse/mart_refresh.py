"""Incremental refresh of the store-by-month revenue mart from deliveries and line corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.measures import total
from tillroll.functions.money import from_cents, line_cents, revenue
from tillroll.operators.lookup import KeyFilter
from tillroll.plans.sales import known
from tillroll.runtime import materialize
from tillroll.warehouse.merges import CorrectedFact
from tillroll.warehouse.tables import UpsertTable

_GRAIN_COLUMNS = ["store_id", "order_month"]
_SCHEMA = "store_id bigint, order_month date, cents bigint, lines bigint"


class StoreMonthMart:
    """Revenue per store and month across all lines and corrections ingested so far.

    The mart is updated from a stored fact table one batch at a time. For each changed line, it subtracts the
    previous version from its store-month aggregate and adds the new version to its own. Aggregates are never
    recomputed in full, because a few scattered corrections can affect nearly all of them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, stores: DataFrame
    ):
        self.fact = CorrectedFact(spark, f"{folder}/store_month_lines", orders)
        self.cells = UpsertTable(
            spark, folder, "store_month_cells", _SCHEMA, _GRAIN_COLUMNS
        )
        self.stores = stores

    def load(self, lines: DataFrame) -> None:
        """Add newly delivered lines, plus existing lines whose order has since arrived."""
        self.fact.load(lines)
        self._catch_up()

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Apply new corrections and return the revenue before and after for each affected store-month."""
        self.fact.merge(updates)
        return known(self._catch_up(), self.stores, "store_id").select(
            *_GRAIN_COLUMNS,
            from_cents(F.col("cents_before")).alias("revenue_before"),
            from_cents(F.col("cents")).alias("revenue_after"),
        )

    def read(self) -> DataFrame:
        """Return the aggregates that belong to a known store and have at least one line."""
        non_empty_df = self.cells.read().filter(F.col("lines") > 0)
        return known(non_empty_df, self.stores, "store_id").select(
            *_GRAIN_COLUMNS, revenue(), "lines"
        )

    def _catch_up(self) -> DataFrame:
        """Apply all pending fact batches, including any left by an interrupted run.

        Return the aggregates affected by the latest batch.
        """
        *backlog, latest_batch_id = range(
            self.cells.next_batch(), self.fact.table.next_batch()
        )
        for batch_id in backlog:
            self._follow(batch_id)
        return self._follow(latest_batch_id)

    def _follow(self, batch_id: int) -> DataFrame:
        batch_df = self.fact.table.read_batch(batch_id)
        deltas = _signed_deltas(batch_df, 1)
        if batch_id:
            key_filter = KeyFilter(batch_df, self.fact.key)
            deltas = deltas.union(
                _signed_deltas(
                    key_filter.rows_of(self.fact.table.read(batch_id, key_filter)), -1
                )
            )
        net_deltas = deltas.groupBy(*_GRAIN_COLUMNS).agg(
            total("cents").alias("cents"), total("lines").alias("lines")
        )
        previous_df = self.cells.read(before=batch_id).toDF(
            *_GRAIN_COLUMNS, "cents_before", "lines_before"
        )
        new_totals = {
            name: F.col(f"{name}_before") + F.col(name) for name in ("cents", "lines")
        }
        updated_df = materialize(
            net_deltas.join(previous_df, _GRAIN_COLUMNS, "left")
            .fillna(0)
            .withColumns(new_totals)
        )
        self.cells.upsert(batch_id, updated_df)
        return updated_df


def _signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Return the delta to the store-month aggregate from adding (1) or removing (-1) each line."""
    return (
        lines.filter(~F.col("is_deleted"))
        .withColumn("order_month", month_start("order_date"))
        .dropna(subset=_GRAIN_COLUMNS)
        .select(
            *_GRAIN_COLUMNS,
            (sign * line_cents()).alias("cents"),
            F.lit(sign).alias("lines"),
        )
    )
