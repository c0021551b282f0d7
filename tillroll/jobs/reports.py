"""Store and menu reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import publishing
from tillroll.plans import menu, offers, recent, stores
from tillroll.plans.sales import order_sales
from tillroll.runtime import resolve_output_folder
from tillroll.sources.delivery import Delivery


def store_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each store's totals and its label by revenue quartile: best, middle or low performing."""
    source = Delivery(spark, data_dir)
    report = stores.store_performance(
        order_sales(source.lines, source.orders), source.stores
    )
    return publishing.store_performance(
        report, resolve_output_folder(spark, output_dir)
    )


def at_risk_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of stores in the bottom revenue quartile."""
    source = Delivery(spark, data_dir)
    return stores.at_risk_stores(
        order_sales(source.lines, source.orders), source.stores
    )


def store_quartile_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare low, middle and best performing stores by order count, order value and channel mix."""
    source = Delivery(spark, data_dir)
    return stores.quartile_diagnosis(
        order_sales(source.lines, source.orders), source.stores
    )


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by store state and city, with each city's share of state revenue."""
    source = Delivery(spark, data_dir)
    return stores.revenue_by_location(
        order_sales(source.lines, source.orders), source.stores
    )


def approx_order_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value quartiles per store, which are more informative than the mean."""
    source = Delivery(spark, data_dir)
    return stores.order_value_quartiles(
        order_sales(source.lines, source.orders), source.stores
    )


def local_offer_uplift(
    spark: SparkSession,
    data_dir: str,
    offer_start: date | None = None,
    offer_category: str | None = None,
    offer_stores: Sequence[int] | None = None,
    offer_days: int = offers.OFFER_DAYS,
) -> DataFrame:
    """Estimate an offer's daily revenue uplift in participating stores, using the others as the control group.

    By default, assumes the offer ran in the low-performing stores for the 28 days up to the latest sale.
    """
    source = Delivery(spark, data_dir)
    offer = offers.Offer(offer_start, offer_category, offer_stores, offer_days)
    return offers.daily_uplift(
        source.lines, source.orders, source.stores, source.products, offer
    )


def offer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue uplift of each offer in ``offers`` for its stores listed in ``offer_stores``."""
    source = Delivery(spark, data_dir)
    offer_tables = source.read("offers"), source.read("offer_stores")
    return offers.offer_reviews(
        source.lines, source.orders, source.stores, source.products, *offer_tables
    )


def category_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each menu category's growth or decline for the last 30 days vs. the previous 30."""
    return publishing.category_trends(
        _compute_category_trends(Delivery(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
    )


def category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank menu categories by 30-day unit growth, with each one's growth relative to the top category."""
    return menu.category_leaderboard(
        _compute_category_trends(Delivery(spark, data_dir))
    )


def product_bundle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of products is ordered together, to identify bundle candidates."""
    source = Delivery(spark, data_dir)
    return menu.bundle_pairs(source.lines, source.products)


def _compute_category_trends(source: Delivery) -> DataFrame:
    return recent.category_trends(source.lines, source.orders, source.products)
