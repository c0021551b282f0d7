"""Customer behaviour and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import customers, reach
from tillroll.plans.sales import order_sales
from tillroll.sources.delivery import Delivery


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, spend and account age for every customer, including those with no orders."""
    return _build_profiles(Delivery(spark, data_dir)).select(
        "customer_id",
        *customers.purchase_measures(),
        "last_order_date",
        "recency_days",
        "account_age_days"
    )


def reactivation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with no orders for 90 days or more, to target with a reactivation offer."""
    return customers.reactivation_list(_build_profiles(Delivery(spark, data_dir)))


def repeat_purchase_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of orders followed by another from the same customer within 30 days."""
    return customers.repeat_purchase_rates(
        customers.customer_visits(Delivery(spark, data_dir).orders)
    )


def customer_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reactivations after 90 or more inactive days, and whether the customer returned within 30 days."""
    return customers.reactivation_visits(
        customers.customer_visits(Delivery(spark, data_dir).orders)
    )


def customer_favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three most purchased products, for personalised offers."""
    source = Delivery(spark, data_dir)
    purchases_df = customers.customer_purchases(source.lines, source.orders)
    return customers.favourite_products(purchases_df, source.customers, source.products)


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts for each store."""
    return reach.store_customers(Delivery(spark, data_dir).orders)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the number of customers who ordered in the trailing 30 and 90 days."""
    return reach.active_customers(Delivery(spark, data_dir).orders)


def _build_profiles(source: Delivery) -> DataFrame:
    return customers.customer_profiles(
        order_sales(source.lines, source.orders), source.customers
    )
