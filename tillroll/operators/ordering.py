"""Sorting and ranking operators that avoid moving a whole table or key into a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime import materialize

PIECE, POSITION = "_piece", "_position"


def sort_with_partition_positions(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort rows globally and add each row's partition ID and position.

    ``PIECE`` is the range partition ID. Partitions are similar in size even if the leading columns are
    skewed. ``POSITION`` increases in sort order and is consecutive within a partition. Both depend on
    sampled range bounds and could change on recomputation, so the result is checkpointed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {PIECE: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
        )
    )


def with_row_index(df: DataFrame, name: str, *order_by: str) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order."""
    sorted_df = sort_with_partition_positions(df, *order_by)
    preceding_rows = F.sum("rows").over(Window.orderBy(PIECE)) - F.col("rows")
    offsets = (
        sorted_df.groupBy(PIECE)
        .agg(F.count("*").alias("rows"), F.min(POSITION).alias("start"))
        .select(PIECE, (preceding_rows - F.col("start")).alias("_shift"))
    )
    # The offsets have one row per shuffle partition, so they are small enough to broadcast.
    joined = sorted_df.join(F.broadcast(offsets), PIECE)
    return joined.select(*df.columns, (F.col(POSITION) + F.col("_shift")).alias(name))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows with a one-based ``rank_no``. Each task emits only its local top ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorted first.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(df.columns)
