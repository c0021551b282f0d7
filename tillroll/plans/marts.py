"""Data marts: narrow summaries of sales. ``sales`` is the output of ``order_sales``.

If ``counted_in`` is set, ``sales`` is pre-aggregated and ``counted_in`` names its order count column.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import from_cents, revenue
from tillroll.functions.text import or_unknown
from tillroll.operators.ordering import latest_per_key, top_n
from tillroll.operators.timeseries import as_of_join
from tillroll.plans.sales import (
    drop_undated,
    line_measures,
    aggregate_sales_with_order_count,
    aggregate_sales,
)
from tillroll.runtime import union_by_name

TOP_PRODUCTS = 10


def store_month_revenue(
    sales: DataFrame, stores: DataFrame, counted_in: str | None = None
) -> DataFrame:
    """Aggregate revenue, units and orders per known store and calendar month."""
    month = month_start("order_date").alias("order_month")
    monthly_sales = aggregate_sales_with_order_count(
        drop_undated(sales), "store_id", month, counted_in=counted_in
    )
    joined = monthly_sales.join(stores, "store_id")
    return joined.select(
        "store_id", "order_month", "store_name", revenue(), "quantity", "orders"
    )


def top_products(
    lines: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS, summed: bool = False
) -> DataFrame:
    """Return the top ``n`` products by revenue from deduplicated lines, including those with no matching order.

    If ``summed`` is true, the lines are pre-aggregated and already have a ``cents`` column.
    """
    line_sales = lines if summed else lines.select("product_id", *line_measures())
    totals = aggregate_sales(line_sales, "product_id").join(products, "product_id")
    ranked = top_n(totals, n, F.desc("cents"), "product_id")
    return ranked.select(
        "rank_no", "product_id", "product_name", "category", revenue(), "quantity"
    )


def revenue_by_channel(sales: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Aggregate revenue, units and orders per channel, with each channel's share of total revenue."""
    totals = aggregate_sales_with_order_count(
        sales, or_unknown("order_channel").alias("order_channel"), counted_in=counted_in
    )
    # An unpartitioned window is safe because there is only one row per channel.
    share = F.try_divide("cents", F.sum("cents").over(Window.partitionBy()))
    return totals.select(
        "order_channel", revenue(), "quantity", "orders", share.alias("revenue_share")
    )


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the store, product and channel marts, keyed by ``mart``, ``member`` and ``period``."""
    combined = union_by_name(
        mart.withColumn("mart", F.lit(name)) for name, mart in marts.items()
    )
    member = F.coalesce(
        F.coalesce("store_id", "product_id").cast("string"), "order_channel"
    ).alias("member")
    period = F.coalesce(F.date_format("order_month", "yyyy-MM"), F.lit("all")).alias(
        "period"
    )
    return combined.select(
        "mart", member, period, "revenue", "quantity", "orders", "rank_no"
    )


def revenue_by_membership(
    sales: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by membership type as of the start of the order date.

    Orders and changes are both reduced to one row per customer and day before the as-of join. Window size
    is therefore bounded by the number of dates, even for the busiest customer or all guests combined.
    """
    visits = aggregate_sales_with_order_count(
        drop_undated(sales), "customer_id", "order_date"
    )
    changes = updates.select(
        "customer_id",
        F.date_add(F.to_date("changed_at"), 1).alias("order_date"),
        "changed_at",
        "update_id",
        or_unknown(F.when(~F.col("is_deleted"), F.col("membership_type"))).alias(
            "changed_to"
        ),
    )
    effective_changes = latest_per_key(
        changes, ["customer_id", "order_date"], ["changed_at", "update_id"]
    )
    membership = or_unknown(F.coalesce("changed_to", "membership_type"))
    return (
        as_of_join(visits, effective_changes, "customer_id", "order_date", "changed_to")
        .join(customers.select("customer_id", "membership_type"), "customer_id", "left")
        .groupBy(
            month_start("order_date").alias("order_month"),
            membership.alias("membership_type"),
        )
        .agg(
            from_cents(F.sum("cents")).alias("revenue"), F.sum("orders").alias("orders")
        )
    )
