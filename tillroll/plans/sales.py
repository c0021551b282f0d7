"""Order lines joined to their orders, at the three grains that all other plans build on.

Redelivered rows are exact duplicates, so a distinct over the columns a plan needs is enough to
deduplicate them. Revenue stays in ``cents`` until the final output.

Lines are by far the largest table. They are normally repartitioned once by ``order_id``, so deduplication,
aggregation and joins need no further shuffle. If one order or set of duplicates is too large for a task, the
repartition is skipped; each step then partially aggregates before shuffling on its own keys, which avoids skew.
The partition count scales with the size of the lines table to keep per-task memory bounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.functions.money import from_cents, line_cents
from tillroll.operators.skew import (
    has_hot_key,
    join_on_nullable_key,
    repartition_unless_skewed,
    estimate_shuffle_partitions,
)

LINE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price")
ORDER_COLUMNS = ("customer_id", "store_id", "order_date", "order_channel")


def deduplicate_lines(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct order lines with ``order_item_id`` and the given columns."""
    return lines.select("order_item_id", *columns).distinct()


def line_measures() -> list[Column]:
    """Return the ``cents`` and ``quantity`` expressions for an order line."""
    return [line_cents().alias("cents"), F.col("quantity")]


def repartition_by_order(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition lines or orders by ``order_id``, unless that key is skewed."""
    return repartition_unless_skewed(df, "order_id", num_partitions)


def estimate_order_partitions(lines: DataFrame, orders: DataFrame) -> int | None:
    """Estimate a partition count for both tables, or return None if they are small or ``order_id`` is skewed.

    The join avoids another shuffle only if both sides have the same number of partitions.
    """
    if has_hot_key(lines, "order_id") or has_hot_key(orders, "order_id"):
        return None
    return estimate_shuffle_partitions("order_id", lines, orders)


def unique_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, leaving them partitioned by ``order_id`` so a join on it needs no further shuffle."""
    return orders.select("order_id", *ORDER_COLUMNS).dropDuplicates(["order_id"])


def deduplicate_orders_for_skew_join(
    orders: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return distinct orders with the given columns, for a join with lines that may be skewed on ``order_id``.

    Unlike ``unique_orders``, the result is deliberately shuffled again for the join. Adaptive query
    execution only splits a skewed partition when both sides of the join are plain shuffles.
    """
    return orders.select("order_id", *columns).distinct()


def drop_undated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("order_date").isNotNull())


def known(df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Keep the rows whose join key exists in the dimension."""
    return df.join(dimension, join_key, "left_semi")


def sales_aggregates() -> list[Column]:
    """Return sum expressions for ``cents`` and ``quantity`` that default to 0 when all values are null."""
    return [total("cents").alias("cents"), total("quantity").alias("quantity")]


def aggregate_sales(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``cents`` and ``quantity`` per group."""
    return df.groupBy(*keys).agg(*sales_aggregates())


def aggregate_sales_with_order_count(
    df: DataFrame, *keys: Column | str, counted_in: str | None = None
) -> DataFrame:
    """Aggregate ``cents``, ``quantity`` and ``orders`` per group. Each order must appear at most once per group.

    For pre-aggregated input, ``counted_in`` names the column that holds each row's order count.
    """
    order_count = F.sum(counted_in) if counted_in else F.count("*")
    return df.groupBy(*keys).agg(*sales_aggregates(), order_count.alias("orders"))


def order_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order that has lines.

    Lines are aggregated before the join. This reduces even a very large order to one row, leaves both sides
    partitioned by ``order_id``, and turns downstream distinct order counts into plain row counts.
    """
    return _aggregate_and_join_orders(lines, orders, "order_id")


def order_product_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order and product, which bounds the rows per order by the number of products."""
    return _aggregate_and_join_orders(lines, orders, "order_id", "product_id")


def dated_line_sales(
    lines: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    """Return one row per line of a dated order, for aggregations that need no order count."""
    line_columns = ("order_id", "product_id", *line_measures())
    lines, deduped_orders = _prepare_join_inputs(
        lines, drop_undated(orders), ("order_date", *order_columns)
    )
    return deduplicate_lines(lines, *line_columns).join(deduped_orders, "order_id")


def sales_fact(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Left-join each order line to its order, product, store and customer, leaving nulls where unmatched.

    ``unit_price`` is the price charged; ``city`` and ``state`` come from the store. Customers are joined to orders
    so lines are shuffled only once, and the small tables are joined last so their strings are never shuffled.
    """
    renamed_products = products.withColumnRenamed("unit_price", "unit_price_product")
    renamed_customers = customers.withColumnsRenamed(
        {"city": "city_customer", "state": "state_customer"}
    )
    line_columns = (*LINE_COLUMNS, "line_total")
    lines, orders = _prepare_join_inputs(lines, orders, ORDER_COLUMNS)
    enriched_orders = join_on_nullable_key(
        orders, renamed_customers, "customer_id", "order_id"
    )
    return (
        deduplicate_lines(lines, *line_columns)
        .join(enriched_orders, "order_id", "left")
        .join(renamed_products, "product_id", "left")
        .join(stores, "store_id", "left")
        .select(
            "order_item_id",
            *line_columns,
            *ORDER_COLUMNS,
            *renamed_products.drop("product_id").columns,
            *stores.drop("store_id").columns,
            *renamed_customers.drop("customer_id").columns,
            from_cents(line_cents()).alias("revenue"),
        )
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """Return totals for the orders in ``order_sales`` that have both an order date and a customer ID."""
    return (
        drop_undated(sales)
        .filter(F.col("customer_id").isNotNull())
        .select(
            "order_id",
            "customer_id",
            "order_date",
            from_cents(F.col("cents")).alias("order_revenue"),
            F.col("quantity").alias("order_quantity"),
        )
    )


def _copartition_by_order(
    lines: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    partitions = estimate_order_partitions(lines, orders)
    return repartition_by_order(lines, partitions), (
        repartition_by_order(orders, partitions) if partitions else orders
    )


def _prepare_join_inputs(
    lines: DataFrame, orders: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return lines and deduplicated orders for a line-level join, co-partitioned unless the lines are skewed."""
    if has_hot_key(lines, "order_id"):
        return lines, deduplicate_orders_for_skew_join(orders, *columns)
    lines, orders = _copartition_by_order(lines, orders)
    return lines, unique_orders(orders).select("order_id", *columns)


def _aggregate_and_join_orders(
    lines: DataFrame, orders: DataFrame, *keys: str
) -> DataFrame:
    lines, orders = _copartition_by_order(lines, orders)
    deduped_lines = deduplicate_lines(lines, *keys, *line_measures())
    return aggregate_sales(deduped_lines, *keys).join(unique_orders(orders), "order_id")
