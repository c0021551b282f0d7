"""Approximate distinct customer counts.

Orders are scanned once and only HyperLogLog sketches are shuffled. Sketches are mergeable, so cumulative and
rolling counts come from the same pass, and the input needs no deduplication.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.timeseries import fill_gaps
from tillroll.plans.sales import drop_undated

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def store_customers(orders: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers for each store."""
    order_month = month_start("order_date").alias("order_month")
    monthly_sketches = _build_sketches(
        orders.filter(F.col("store_id").isNotNull()), "store_id", order_month
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("order_month")
    return monthly_sketches.select(
        "store_id",
        "order_month",
        _estimate_cardinality(F.col("sketch")).alias("customers"),
        _estimate_cardinality(_union_sketches("sketch", cumulative_window)).alias(
            "customers_to_date"
        ),
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate active customers per calendar day over the last 30 days and 90 days (three 30-day windows)."""
    daily_sketches = fill_gaps(
        _build_sketches(orders, "order_date"), "order_date", step_days=1
    )
    rolling_30d_window = Window.orderBy("order_date").rowsBetween(-29, 0)
    stride_30d_window = Window.partitionBy(
        F.pmod(F.unix_date("order_date"), 30)
    ).orderBy("order_date")
    return daily_sketches.withColumn(
        "span", _union_sketches("sketch", rolling_30d_window)
    ).select(
        F.col("order_date").alias("calendar_date"),
        _estimate_cardinality(F.col("span")).alias("active_30d"),
        _estimate_cardinality(
            _union_sketches("span", stride_30d_window.rowsBetween(-2, 0))
        ).alias("active_90d"),
    )


def _build_sketches(orders: DataFrame, *keys: Column | str) -> DataFrame:
    customer_orders = drop_undated(orders).filter(F.col("customer_id").isNotNull())
    return customer_orders.groupBy(*keys).agg(
        F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def _union_sketches(sketch_column: str, window: WindowSpec) -> Column:
    # A union over no sketches returns an empty sketch with the default lgConfigK, which would fail later unions.
    return F.when(
        F.count(sketch_column).over(window) > 0,
        F.hll_union_agg(sketch_column).over(window),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
