"""Customer behaviour: recency, frequency, spending, repeat purchases and favourite products.

Windows run over a customer's days or products instead of individual orders. Even for a customer with a
large share of all orders, window size is therefore bounded by the number of dates or products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import from_cents
from tillroll.operators.skew import (
    has_hot_key,
    repartition_unless_skewed,
    estimate_shuffle_partitions,
)
from tillroll.operators.timeseries import last_date
from tillroll.plans.sales import (
    drop_undated,
    known,
    order_product_sales,
    aggregate_sales_with_order_count,
)
from tillroll.runtime import materialize

NEVER_ORDERED_DAYS = 999
INACTIVE_DAYS = 90
REPEAT_DAYS = 30
TOP_FAVOURITES = 3

BEHAVIOUR_FEATURES = (
    "purchase_frequency",
    "spending",
    "avg_order_value",
    "total_quantity",
    "recency_days",
    "account_age_days",
)


def purchase_measures() -> dict[str, Column]:
    """Build features from ``orders``, ``cents`` and ``quantity``, using 0 for customers without orders."""
    spending = from_cents(F.col("cents"))
    measures = {
        "purchase_frequency": F.col("orders"),
        "spending": spending,
        "avg_order_value": spending / F.col("orders"),
        "total_quantity": F.col("quantity"),
    }
    return {name: F.coalesce(value, F.lit(0)) for name, value in measures.items()}


def customer_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich every customer with ``BEHAVIOUR_FEATURES`` and ``last_order_date`` from ``order_sales``.

    Day counts are relative to ``as_of``, the latest sale date across all customers, including guests.
    """
    purchase_totals = materialize(
        drop_undated(sales)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("cents").alias("cents"),
            F.sum("quantity").alias("quantity"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    recency = F.coalesce(
        F.datediff("as_of", "last_order_date"), F.lit(NEVER_ORDERED_DAYS)
    )
    account_age = F.greatest(F.datediff("as_of", "signup_date"), F.lit(0))
    return (
        customers.join(purchase_totals, "customer_id", "left")
        .withColumn("as_of", last_date(purchase_totals, "last_order_date"))
        .withColumns(
            {
                **purchase_measures(),
                "recency_days": recency,
                "account_age_days": account_age,
            }
        )
        .drop("orders", "cents", "quantity")
    )


def clustering_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``customer_profiles`` without names or emails, materialised for iterative clustering."""
    return materialize(
        customer_profiles(sales, customers.drop("first_name", "last_name", "email"))
    )


def reactivation_list(
    profiles: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Select inactive ``customer_profiles`` for a win-back offer, including customers who never ordered."""
    inactive = profiles.filter(F.col("recency_days") >= inactive_days)
    return inactive.select(
        "customer_id",
        "email",
        "membership_type",
        "last_order_date",
        "recency_days",
        "spending",
    )


def customer_visits(orders: DataFrame) -> DataFrame:
    """Aggregate orders to one row per customer and day, with the previous and next visit dates."""
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    customer_orders = drop_undated(orders).filter(F.col("customer_id").isNotNull())
    return (
        repartition_unless_skewed(customer_orders, "customer_id")
        .select("customer_id", "order_date", "order_id")
        .distinct()
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders"))
        .withColumn("previous_order_date", F.lag("order_date").over(date_window))
        .withColumn("next_order_date", F.lead("order_date").over(date_window))
    )


def repeat_purchase_rates(visits: DataFrame) -> DataFrame:
    """Compute the monthly share of orders where the customer's next order came 1 to 30 days later.

    Only the last order of a visit can qualify, since the others are followed by a same-day order.
    """
    has_repeat = F.datediff("next_order_date", "order_date") <= REPEAT_DAYS
    return (
        visits.groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.sum("orders").alias("orders"),
            F.count_if(has_repeat).alias("repeated_orders"),
        )
        .withColumn("repeat_rate", F.col("repeated_orders") / F.col("orders"))
    )


def reactivation_visits(visits: DataFrame) -> DataFrame:
    """Return visits after a gap of at least ``INACTIVE_DAYS``, flagging repeats within ``REPEAT_DAYS``."""
    has_repeat = F.datediff("next_order_date", "order_date") <= REPEAT_DAYS
    return visits.select(
        "customer_id",
        F.col("order_date").alias("comeback_date"),
        F.datediff("order_date", "previous_order_date").alias("idle_days"),
        "next_order_date",
        F.coalesce(has_repeat, F.lit(False)).alias("repeated_30d"),
    ).filter(F.col("idle_days") >= INACTIVE_DAYS)


def customer_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``order_product_sales`` without guests, repartitioning large inputs by customer unless skewed.

    Few purchases share both customer and product, so pre-aggregation would barely reduce this shuffle.
    """
    customer_orders = orders.filter(F.col("customer_id").isNotNull())
    purchases = order_product_sales(lines, customer_orders)
    num_partitions = estimate_shuffle_partitions("order_id", lines)
    if num_partitions and not has_hot_key(customer_orders, "customer_id"):
        return purchases.repartition(num_partitions, "customer_id")
    return purchases


def favourite_products(
    product_sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    n: int = TOP_FAVOURITES,
) -> DataFrame:
    """Return each customer's top ``n`` products by net units, from ``customer_purchases``."""
    totals = aggregate_sales_with_order_count(
        known(product_sales, products, "product_id"), "customer_id", "product_id"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("quantity"), "product_id"
    )
    favourites = (
        totals.filter(F.col("quantity") > 0)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= n)
    )
    return known(favourites, customers, "customer_id").select(
        "customer_id", "rank_no", "product_id", "quantity", "orders"
    )
