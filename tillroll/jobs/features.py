"""Forecast model inputs at each feature engineering stage, for inspection and reuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.sales import (
    daily_sales,
    product_daily_demand,
    store_daily_sales,
    weekly_sales,
)
from tillroll.models.specs import STORE_REVENUE
from tillroll.operators.holdout import get_training_rows, with_split
from tillroll.operators.preparation import Indicators, medians
from tillroll.plans import series
from tillroll.plans.series import PRODUCT, STORE
from tillroll.runtime import materialize
from tillroll.sources.delivery import Delivery


def daily_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain-wide daily series with revenue lags, rolling means and calendar features."""
    return series.daily_features(daily_sales(spark, data_dir))


def weekly_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain-wide weekly series with revenue lags, rolling means and calendar features."""
    return series.weekly_features(weekly_sales(spark, data_dir))


def store_revenue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's daily series with revenue lags, rolling means and calendar features."""
    source = Delivery(spark, data_dir)
    return series.store_panel(source.lines, source.orders, source.stores).features()


def product_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's daily series with quantity lags, rolling means and calendar features."""
    source = Delivery(spark, data_dir)
    return series.product_panel(source.lines, source.orders, source.products).features()


def tomorrow_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's scoring row by carrying its latest features forward to the prediction date."""
    source = Delivery(spark, data_dir)
    panel = series.store_panel(source.lines, source.orders, source.stores)
    return panel.materialized().carried_forward().drop(*STORE.attributes)


def tomorrow_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's scoring row by carrying its latest features forward to the prediction date."""
    source = Delivery(spark, data_dir)
    panel = series.product_panel(source.lines, source.orders, source.products)
    return panel.materialized().carried_forward().drop(*PRODUCT.attributes)


def store_product_advanced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-day demand lags per store and product, with the latest day as lag 1."""
    source = Delivery(spark, data_dir)
    daily_df = series.store_product_daily_units(source.lines, source.orders)
    return series.next_day_store_product_features(
        daily_df, source.stores, source.products
    )


def temporal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's daily series chronologically into training and holdout rows."""
    daily_df = product_daily_demand(spark, data_dir).select(
        "product_id", "order_date", "quantity"
    )
    return with_split(materialize(daily_df), ["product_id"])


def store_features_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lags in the store series with medians computed from the training rows only."""
    value_columns = ("revenue", *STORE.lags.names)
    features_df = store_revenue_features(spark, data_dir).select(
        "store_id", "order_date", *value_columns
    )
    split_df = with_split(materialize(features_df), ["store_id"]).select(
        "store_id", "order_date", "split", *value_columns
    )
    return split_df.fillna(medians(get_training_rows(split_df), STORE.lags.names))


def store_indicator_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's one-hot indices for ID, city, state and type, fitted on the training rows."""
    categorical_columns = STORE_REVENUE.categories
    daily_df = store_daily_sales(spark, data_dir).select(
        "order_date", *categorical_columns
    )
    encoder = Indicators.fit(
        get_training_rows(with_split(materialize(daily_df), ["store_id"])),
        categorical_columns,
    )
    index_columns = [f"{name}_slot" for name in categorical_columns]
    encoded_df = encoder.apply(Delivery(spark, data_dir).stores)
    return encoded_df.select(
        "store_id", *index_columns, F.lit(encoder.width).alias("width")
    )
