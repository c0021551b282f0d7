"""Revenue and demand forecasting and model evaluation jobs.

Models train on the earliest 80% of each series. The four main models also use same-day orders, and this
target leakage makes their holdout scores optimistic; ``leak_free_store_forecast`` gives a realistic estimate.
Pass ``spec`` to run a job with a model variant, such as ``STORE_REVENUE.with_trees(20)``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll import publishing
from tillroll.jobs import features
from tillroll.jobs.sales import daily_sales
from tillroll.models import evaluation, outlook
from tillroll.models.forecast import Forecast, ForecastModel
from tillroll.models.specs import (
    DAILY_SALES,
    PRODUCT_DEMAND,
    STORE_REVENUE,
    WEEKLY_SALES,
    ForecastSpec,
)
from tillroll.operators.holdout import with_split
from tillroll.plans import series
from tillroll.runtime import materialize, resolve_output_folder
from tillroll.sources.delivery import Delivery


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ForecastSpec = DAILY_SALES,
) -> DataFrame:
    """Train and save the chain-wide daily revenue model, and return its holdout predictions."""
    return _train_and_test(
        spec, features.daily_sales_features(spark, data_dir), output_dir
    )


def weekly_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ForecastSpec = WEEKLY_SALES,
) -> DataFrame:
    """Train and save the chain-wide weekly revenue model, and return its holdout predictions."""
    return _train_and_test(
        spec, features.weekly_sales_features(spark, data_dir), output_dir
    )


def store_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ForecastSpec = STORE_REVENUE,
) -> DataFrame:
    """Train and save one daily revenue model for all stores, and return its holdout predictions."""
    return _train_and_test(
        spec, features.store_revenue_features(spark, data_dir), output_dir
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ForecastSpec = PRODUCT_DEMAND,
) -> DataFrame:
    """Train and save one daily demand model for all products, and return its holdout predictions."""
    return _train_and_test(
        spec, features.product_demand_features(spark, data_dir), output_dir
    )


def tomorrow_store_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    spec: ForecastSpec = STORE_REVENUE,
) -> DataFrame:
    """Predict each store's revenue for the day after the latest sale, and write the prediction file.

    Loads the saved model from ``models_dir`` if given; otherwise trains a new one.
    """
    source = Delivery(spark, data_dir)
    panel = series.store_panel(source.lines, source.orders, source.stores)
    return _predict_next_day(
        spec, panel.materialized(), resolve_output_folder(spark, output_dir), models_dir
    )


def tomorrow_product_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    spec: ForecastSpec = PRODUCT_DEMAND,
) -> DataFrame:
    """Predict each product's units for the day after the latest sale, and write the prediction file.

    Loads the saved model from ``models_dir`` if given; otherwise trains a new one.
    """
    source = Delivery(spark, data_dir)
    panel = series.product_panel(source.lines, source.orders, source.products)
    return _predict_next_day(
        spec, panel.materialized(), resolve_output_folder(spark, output_dir), models_dir
    )


def leak_free_store_forecast(
    spark: SparkSession, data_dir: str, spec: ForecastSpec = STORE_REVENUE
) -> DataFrame:
    """Predict store revenue for the holdout rows and the next day, using only features known the day before."""
    source = Delivery(spark, data_dir)
    panel = series.store_panel(
        source.lines, source.orders, source.stores
    ).materialized()
    forecast = Forecast.train(spec.leak_free(), panel.features())
    out_of_sample_df = forecast.held_out.unionByName(
        panel.advanced(), allowMissingColumns=True
    )
    predictions = forecast.model.predict_at_least_zero(out_of_sample_df)
    return predictions.select("store_id", "order_date", "revenue", "predicted_revenue")


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for two naive store revenue baselines that a trained model should outperform."""
    features_df = features.store_revenue_features(spark, data_dir)
    daily_df = materialize(
        features_df.select("store_id", "order_date", "revenue", "revenue_lag_1")
    )
    return evaluation.compute_baseline_metrics(
        with_split(daily_df, ["store_id"]), series.STORE.lags
    )


def product_demand_backtest(
    spark: SparkSession, data_dir: str, spec: ForecastSpec = PRODUCT_DEMAND
) -> DataFrame:
    """Compute the demand model's backtest errors on the last three 30-day periods, retraining before each."""
    source = Delivery(spark, data_dir)
    panel = series.product_panel(source.lines, source.orders, source.products)
    return evaluation.backtest(spec, panel.materialized())


def seven_day_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast chain-wide revenue for each of the seven days after the latest sale."""
    return outlook.revenue_outlook(daily_sales(spark, data_dir))


def store_product_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's units per store and product, for inventory planning."""
    source = Delivery(spark, data_dir)
    return outlook.forecast_store_product_demand(
        series.store_product_daily_units(source.lines, source.orders),
        source.stores,
        source.products,
    )


def _train_and_test(
    spec: ForecastSpec, features_df: DataFrame, output_dir: str | None
) -> DataFrame:
    forecast = Forecast.train(spec, features_df)
    publishing.forecast_model(
        forecast, resolve_output_folder(features_df.sparkSession, output_dir)
    )
    return forecast.predictions


def _predict_next_day(
    spec: ForecastSpec, panel: series.Panel, folder: str, models_dir: str | None
) -> DataFrame:
    """Publish next-day predictions, always loading the model from disk so that they are reproducible."""
    if not models_dir:
        models_dir = publishing.models_folder(folder)
        Forecast.train(spec, panel.features()).model.save(models_dir)
    return publishing.next_day(
        ForecastModel.load(panel.totals.sparkSession, spec, models_dir), panel, folder
    )
