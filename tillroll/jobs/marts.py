"""Data marts, built individually from the source tables or together from the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import marts
from tillroll.plans.sales import order_sales, deduplicate_lines
from tillroll.runtime import resolve_output_folder, run_concurrently
from tillroll.sources.delivery import Delivery
from tillroll.sources.sinks import write_table
from tillroll.warehouse.current import Warehouse


def warehouse_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three marts from the warehouse that ``warehouse_update`` maintains in ``data_dir``.

    Reflects all loads and corrections to date without reading any source table. Returns the union of the marts.
    """
    folder = resolve_output_folder(spark, output_dir)
    mart_dfs = Warehouse(spark, data_dir).marts()
    written_marts = run_concurrently(
        spark,
        {
            name: partial(write_table, mart, folder, name)
            for name, mart in mart_dfs.items()
        },
    )
    return marts.union_marts(written_marts)


def store_month_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart of revenue, units and orders by store and month."""
    source = Delivery(spark, data_dir)
    mart = marts.store_month_revenue(
        order_sales(source.lines, source.orders), source.stores
    )
    return write_table(
        mart, resolve_output_folder(spark, output_dir), "store_month_revenue"
    )


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart of the top ten products by revenue."""
    source = Delivery(spark, data_dir)
    mart = marts.top_products(
        deduplicate_lines(source.lines, "product_id", "quantity", "unit_price"),
        source.products,
    )
    return write_table(
        mart, resolve_output_folder(spark, output_dir), "top_products_by_revenue"
    )


def revenue_by_channel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart of revenue by order channel, with each channel's share."""
    source = Delivery(spark, data_dir)
    mart = marts.revenue_by_channel(order_sales(source.lines, source.orders))
    return write_table(
        mart, resolve_output_folder(spark, output_dir), "revenue_by_channel"
    )


def revenue_by_membership_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's membership tier as of the order date."""
    source = Delivery(spark, data_dir)
    sales = order_sales(source.lines, source.orders)
    return marts.revenue_by_membership(sales, source.customers, source.customer_updates)
