"""Week-ahead forecasts that use no data from the days they predict."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_features
from tillroll.functions.measures import total
from tillroll.models.forecast import ForecastModel
from tillroll.models.specs import Forest, ForecastSpec
from tillroll.operators.timeseries import last_date
from tillroll.plans.series import (
    STORE_PRODUCT_KEYS,
    TREND_DAYS,
    filter_known_store_products,
)
from tillroll.runtime import materialize

WEEK = 7

REVENUE_SHIFT = ForecastSpec(
    name="revenue_shift",
    target="shift",
    learner=Forest(trees=100, rows_per_leaf=5 * WEEK),
    amounts=("recent_shift",),
    calendar=("horizon", "day_of_week", "month"),
    keys=("horizon",),
)

# The revenue target is asinh-transformed: logarithmic above this fraction of the recent mean, and linear below.
LINEAR_SHARE = 0.1
# Huber loss threshold for demand, in multiples of a store-product pair's demand level: quadratic below, linear above.
HUBER_LEVELS = 10
MAX_IRLS_ITERATIONS = 20

# Trailing window lengths, in weeks, of the mean weekly units used to predict a store-product pair's next week.
DEMAND_WINDOWS = {f"mean_{weeks}": weeks for weeks in (1, 4, 13, 52)}


def revenue_outlook(days: DataFrame) -> DataFrame:
    """Forecast chain-wide revenue for each of the seven days after the latest sale, from ``network_days``.

    Every observed day serves as a forecast origin. A forest learns the log ratio of each following day's
    revenue to the 28-day mean at that origin. Growth beyond the training range then needs no extrapolation,
    recurring peaks are learned at full magnitude, and outliers have little influence. Each horizon is
    predicted directly, so errors do not compound.
    """
    days = materialize(days)
    # The unpartitioned window only processes one row per day.
    date_window = Window.orderBy("order_date")
    scale = F.greatest(F.abs("recent_mean"), F.lit(1.0))
    origins_df = (
        days.withColumn(
            "recent_mean",
            F.avg("revenue").over(date_window.rowsBetween(1 - TREND_DAYS, 0)),
        )
        .withColumn(
            "week_mean", F.avg("revenue").over(date_window.rowsBetween(1 - WEEK, 0))
        )
        .select(
            F.col("order_date").alias("origin"),
            "recent_mean",
            ((F.col("week_mean") - F.col("recent_mean")) / scale).alias("recent_shift"),
            F.explode(F.sequence(F.lit(1), F.lit(WEEK))).alias("horizon"),
        )
        .withColumn("order_date", F.date_add("origin", "horizon"))
        .withColumns(calendar_features("order_date"))
    )
    scaled_revenue = F.asinh(F.col("revenue") / scale / LINEAR_SHARE)
    training_df = materialize(
        origins_df.join(days, "order_date").withColumn("shift", scaled_revenue)
    )
    next_week_df = origins_df.filter(F.col("origin") == last_date(days))
    forecast_df = ForecastModel.fit(REVENUE_SHIFT, training_df).predict(next_week_df)
    predicted = F.coalesce(
        F.sinh(REVENUE_SHIFT.prediction) * LINEAR_SHARE * scale, "recent_mean"
    )
    clipped = F.greatest(predicted, F.lit(0.0)).alias("predicted_revenue")
    return forecast_df.select("horizon", "order_date", "recent_mean", clipped)


def forecast_store_product_demand(
    days: DataFrame, stores_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Forecast next week's units for each store-product pair, from ``store_product_daily_units``.

    Weeks are counted back from the latest sale, and weeks without sales after a pair's first sale are
    zero-filled. The series are numerous and sparse, so one pooled linear model learns how to weight a pair's
    short- and long-term averages. With only one week of sales, that week is used as the forecast.
    """
    weeks_ago = F.floor(F.datediff(last_date(days), "order_date") / WEEK).cast("int")
    weekly_df = materialize(
        filter_known_store_products(
            days.withColumn("weeks_ago", weeks_ago), stores_df, products_df
        )
        .groupBy(*STORE_PRODUCT_KEYS, "weeks_ago")
        .agg(total("quantity").alias("units"))
    )
    has_history = not weekly_df.filter(F.col("weeks_ago") > 0).isEmpty()
    predicted = (
        _fit_huber_regression(
            materialize(_build_weekly_training_data(weekly_df)), "next_units"
        )
        if has_history
        else F.col("mean_1")
    )
    clipped = F.greatest(predicted, F.lit(0.0)).alias("predicted_quantity")
    return _build_latest_week_features(weekly_df).select(
        *STORE_PRODUCT_KEYS, "quantity_last_28d", clipped
    )


def _build_weekly_training_data(weekly_df: DataFrame) -> DataFrame:
    """Return the rolling means and the following week's units for each week since a pair's first sale."""
    week_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy(F.desc("weeks_ago"))
    gap_end = F.lead("weeks_ago", 1, -1).over(week_window) + 1
    # Cumulative sums give any rolling mean from the difference of two rows, and forward-fill over empty weeks.
    cumulative_df = weekly_df.withColumns(
        {"so_far": F.sum("units").over(week_window), "quiet_until": gap_end}
    )
    filled_df = cumulative_df.withColumn(
        "weeks_ago", F.explode(F.sequence("weeks_ago", "quiet_until"))
    )
    cum_units = F.col("so_far")
    num_weeks = F.row_number().over(week_window)
    means = [
        (
            (cum_units - F.lag(cum_units, span, 0).over(week_window))
            / F.least(num_weeks, F.lit(span))
        ).alias(name)
        for name, span in DEMAND_WINDOWS.items()
    ]
    next_units = (F.lead(cum_units).over(week_window) - cum_units).alias("next_units")
    return filled_df.select(*means, next_units).filter(F.col("next_units").isNotNull())


def _build_latest_week_features(weekly_df: DataFrame) -> DataFrame:
    """Return each pair's rolling means as of the latest sale, and its total units over the last four weeks."""

    def sum_recent_units(span: int) -> Column:
        return total(F.when(F.col("weeks_ago") < span, F.col("units")))

    num_weeks = F.max("weeks_ago") + 1
    means = [
        (sum_recent_units(span) / F.least(num_weeks, F.lit(span))).alias(name)
        for name, span in DEMAND_WINDOWS.items()
    ]
    return weekly_df.groupBy(*STORE_PRODUCT_KEYS).agg(
        sum_recent_units(4).alias("quantity_last_28d"), *means
    )


def _fit_huber_regression(training_df: DataFrame, target_col: str) -> Column:
    """Fit a Huber regression on the rolling means by iteratively reweighted least squares; return its prediction.

    Residuals are scaled by each pair's demand level so that high-volume pairs do not dominate the fit. A small
    ridge penalty keeps short histories, whose averages are collinear, solvable. Coefficients are rounded because
    their last digits depend on task completion order.
    """
    demand_level = 1 + F.greatest(*[F.abs(name) for name in DEMAND_WINDOWS])
    features_df = VectorAssembler(
        inputCols=list(DEMAND_WINDOWS), outputCol="features"
    ).transform(training_df)
    regression = GeneralizedLinearRegression(
        labelCol=target_col, weightCol="weight", regParam=1e-4
    )

    def predict(coefs: np.ndarray) -> Column:
        terms = zip(
            [F.lit(1.0), *map(F.col, DEMAND_WINDOWS)], coefs.tolist(), strict=True
        )
        return sum(feature * coef for feature, coef in terms)

    coefs = np.zeros(1 + len(DEMAND_WINDOWS))
    for _ in range(MAX_IRLS_ITERATIONS):
        outlier_ratio = F.greatest(
            F.abs(F.col(target_col) - predict(coefs)) / demand_level / HUBER_LEVELS,
            F.lit(1.0),
        )
        model = regression.fit(
            features_df.withColumn("weight", demand_level**-2 / outlier_ratio)
        )
        previous_coefs, coefs = coefs, np.round(
            [model.intercept, *model.coefficients], 6
        )
        if np.allclose(coefs, previous_coefs, atol=1e-3):
            break
    return predict(coefs)
