"""Sales tables and time series."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import menu, recent, sales, series
from tillroll.sources.delivery import Delivery


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized fact table of order lines with order, product, store, customer and revenue columns."""
    source = Delivery(spark, data_dir)
    return sales.sales_fact(
        source.lines, source.orders, source.products, source.stores, source.customers
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units per order, excluding guest orders and orders without a date."""
    source = Delivery(spark, data_dir)
    return sales.order_totals(sales.order_sales(source.lines, source.orders))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chain-wide revenue, units and orders for each day with sales."""
    source = Delivery(spark, data_dir)
    return series.network_days(sales.order_sales(source.lines, source.orders))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chain-wide revenue, units and orders per week ending on Monday, zero-filling empty weeks."""
    source = Delivery(spark, data_dir)
    return series.network_weeks(sales.order_sales(source.lines, source.orders))


def sales_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide trend chart points for the last 28 days with sales."""
    source = Delivery(spark, data_dir)
    return recent.recent_sales_trend(source.lines, source.orders)


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and orders per store and day with sales, for stores with complete attributes."""
    source = Delivery(spark, data_dir)
    return series.store_panel(source.lines, source.orders, source.stores).days()


def product_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and orders per product and day with sales, for products with complete attributes."""
    source = Delivery(spark, data_dir)
    return series.product_panel(source.lines, source.orders, source.products).days()


def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue per menu category and day with sales."""
    source = Delivery(spark, data_dir)
    line_sales = sales.dated_line_sales(source.lines, source.orders)
    return menu.category_days(menu.category_totals(line_sales, source.products))
