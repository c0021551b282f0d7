"""Fact and dimension tables of the star schema. Dimensions use natural keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_features, date_key
from tillroll.functions.money import from_cents, line_cents
from tillroll.functions.text import full_name
from tillroll.operators.history import versions
from tillroll.operators.ordering import latest_per_key
from tillroll.operators.skew import join_on_nullable_key
from tillroll.plans.sales import (
    LINE_COLUMNS,
    repartition_by_order,
    deduplicate_orders_for_skew_join,
    deduplicate_lines,
)

TRACKED_ATTRIBUTES = ["city", "state", "membership_type"]


def dim_customer(customers: DataFrame, *carried: str) -> DataFrame:
    """Build the customer dimension, excluding email. ``carried`` columns are passed through."""
    name = full_name().alias("name")
    return customers.select(
        "customer_id", name, *TRACKED_ATTRIBUTES, "signup_date", *carried
    )


def dim_customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer location and membership. The highest ``update_id`` breaks ties."""
    change_feed = updates.select(
        "customer_id", "changed_at", "update_id", "is_deleted", *TRACKED_ATTRIBUTES
    )
    deduped_changes = latest_per_key(
        change_feed, ["customer_id", "changed_at"], ["update_id"]
    )
    initial_snapshot = customers.select(
        "customer_id", F.lit(False).alias("is_deleted"), *TRACKED_ATTRIBUTES
    )
    change_log = deduped_changes.unionByName(initial_snapshot, allowMissingColumns=True)
    return versions(change_log, "customer_id", TRACKED_ATTRIBUTES)


def dim_store(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "city", "state", "store_type")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "unit_price")


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per calendar day from the first order date to the last."""
    date_range = orders.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    dates = date_range.select(F.explode("days").alias("calendar_date"))
    return dates.withColumns(calendar_features("calendar_date")).select(
        date_key("calendar_date").alias("date_id"),
        "calendar_date",
        F.col("day_of_month").alias("day"),
        "month",
        "quarter",
        "year",
        "day_of_week",
    )


def fact_sales(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build the fact table at order line grain, recomputing line totals. Unmatched foreign keys are null."""
    enriched_orders = with_order_foreign_keys(
        deduplicate_orders_for_skew_join(
            orders, "customer_id", "store_id", "order_date"
        ),
        stores,
        customers,
    )
    line_sales = deduplicate_lines(repartition_by_order(lines), *LINE_COLUMNS).join(
        enriched_orders, "order_id", "left"
    )
    return with_foreign_key(line_sales, products, "product").select(
        "order_item_id",
        "order_id",
        "customer_key",
        "store_key",
        "product_key",
        date_key("order_date").alias("date_key"),
        "quantity",
        "unit_price",
        from_cents(line_cents()).alias("line_total"),
    )


def with_order_foreign_keys(
    orders: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    return with_foreign_key(
        with_foreign_key(orders, customers, "customer"), stores, "store"
    )


def with_foreign_key(df: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_key`` to orders or lines, set to ``<name>_id`` if it exists in the dimension and null otherwise."""
    natural_key = f"{name}_id"
    dimension_keys = dimension.select(
        natural_key, F.col(natural_key).alias(f"{name}_key")
    )
    return join_on_nullable_key(df, dimension_keys, natural_key, "order_id")
