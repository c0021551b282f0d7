"""Streaming jobs that process all available source data and then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes newly added
files. To run a job continuously, call ``follow`` on its class in ``tillroll.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime import resolve_output_folder
from tillroll.sources.delivery import Delivery
from tillroll.streaming.dimensions import CustomerChanges
from tillroll.streaming.feeds import union_streams, replay, write_empty_trigger_file
from tillroll.streaming.matching import SalesFact, UnmatchedLines
from tillroll.streaming.totals import (
    CategoryWindows,
    CustomerPurchases,
    DailySales,
    RunningTotals,
    StoreFeatures,
)
from tillroll.streaming.validation import LineValidation


def stream_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and order-line streams into the sales fact table, regardless of arrival order."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return SalesFact(spark, folder).catch_up(_replay_lines_and_orders(source, folder))


def stream_unmatched_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record an alert for each streamed order line with no matching order within one hour."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return (
        UnmatchedLines(spark, folder)
        .catch_up(_replay_lines_and_orders(source, folder))
        .drop("reason")
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update chain-wide daily sales from the order-line stream, restating days with late-arriving data."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _compute_totals(DailySales(spark, folder, source.orders), source, folder)


def stream_store_latest_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each store's next-day lags and rolling means from the order-line stream."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _compute_totals(
        StoreFeatures(spark, folder, source.orders, source.stores), source, folder
    )


def stream_category_30d_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each menu category's units and revenue over a 30-day sliding window from the order-line stream."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _compute_totals(
        CategoryWindows(spark, folder, source.orders, source.products), source, folder
    )


def stream_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's purchase frequency, spending and last order from the order-line stream."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _compute_totals(
        CustomerPurchases(spark, folder, source.orders), source, folder
    )


def stream_line_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the keys and measures of incoming order lines, and route each to the accepted table or quarantine."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    validation_results = LineValidation(
        spark, folder, source.orders, source.products
    ).catch_up(_replay_lines(source, folder))
    return validation_results.select("order_item_id", "order_id", "verdict")


def stream_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the customer change stream to the dimension table; stale updates never overwrite newer ones."""
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    changes = replay(source, "customer_updates", folder)
    return (
        CustomerChanges(spark, folder, source.customers)
        .catch_up(changes)
        .drop("last_update_id")
    )


def _compute_totals(job: RunningTotals, source: Delivery, folder: str) -> DataFrame:
    if job.may_have_waiting_lines():
        write_empty_trigger_file(source.spark, "order_items", folder)
    return job.catch_up(_replay_lines(source, folder))


def _replay_lines(source: Delivery, folder: str) -> DataFrame:
    return replay(source, "order_items", folder)


def _replay_lines_and_orders(source: Delivery, folder: str) -> DataFrame:
    return union_streams(
        _replay_lines(source, folder), replay(source, "store_orders", folder)
    )
