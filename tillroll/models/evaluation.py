"""Forecast model evaluation: naive baselines and backtests."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.models.forecast import ForecastModel
from tillroll.models.specs import ForecastSpec
from tillroll.operators.holdout import (
    error_metrics,
    get_holdout_rows,
    get_training_rows,
)
from tillroll.operators.timeseries import LagSpec
from tillroll.plans.series import Panel
from tillroll.runtime import materialize, run_concurrently, create_local_df

BACKTEST_FOLDS = 3
BACKTEST_DAYS = 30

_BACKTEST_SCHEMA = """
    fold int, test_start date, train_rows bigint, test_rows bigint,
    baseline_mae double, mae double, rmse double
"""


def compute_baseline_metrics(split_df: DataFrame, lag_spec: LagSpec) -> DataFrame:
    """Compute hold-out error metrics for the training-mean and previous-value baselines."""
    training_mean = get_training_rows(split_df).agg(F.avg(lag_spec.measure)).scalar()
    predictions_df = get_holdout_rows(split_df).withColumns(
        {
            "training_mean": training_mean,
            "previous_day": F.coalesce(lag_spec.lag_name(1), training_mean),
        }
    )
    baselines = [
        F.struct(F.lit(name).alias("baseline"), *error_metrics(lag_spec.measure, name))
        for name in ("training_mean", "previous_day")
    ]
    return predictions_df.agg(F.array(baselines).alias("baselines")).select(
        F.inline("baselines")
    )


def backtest(
    spec: ForecastSpec, panel: Panel, num_folds: int = BACKTEST_FOLDS
) -> DataFrame:
    """Run an expanding-window backtest over the last ``num_folds`` 30-day periods, refitting for each."""
    spark = panel.totals.sparkSession
    features = materialize(panel.features())
    last_sale_date = panel.totals.agg(F.max("order_date")).first()[0]

    def get_test_start(fold: int) -> date | None:
        return last_sale_date and last_sale_date - timedelta(
            days=(num_folds - fold + 1) * BACKTEST_DAYS - 1
        )

    test_starts = {fold: get_test_start(fold) for fold in range(1, num_folds + 1)}
    stats = features.agg(
        *(_fold_stats(spec, start) for start in test_starts.values())
    ).first()
    steps = {
        fold: partial(_evaluate_fold, spec, features, start, *stats[fold - 1])
        for fold, start in test_starts.items()
    }
    rows = [
        (fold, test_starts[fold], *metrics)
        for fold, metrics in run_concurrently(spark, steps).items()
    ]
    return create_local_df(spark, rows, _BACKTEST_SCHEMA)


def _fold_conditions(spec: ForecastSpec, start: date | None) -> tuple[Column, Column]:
    """Return the filter conditions for a fold's training and test rows."""
    days_since_start = F.datediff(spec.date, F.lit(start))
    return days_since_start < 0, days_since_start.between(0, BACKTEST_DAYS - 1)


def _fold_stats(spec: ForecastSpec, start: date | None) -> Column:
    """Build the aggregate expression for a fold's training row count, test row count and mean training target."""
    is_train, is_test = _fold_conditions(spec, start)
    return F.struct(
        F.count_if(is_train),
        F.count_if(is_test),
        F.avg(F.when(is_train, F.col(spec.target))),
    )


def _evaluate_fold(
    spec: ForecastSpec,
    features: DataFrame,
    start: date | None,
    train_rows: int,
    test_rows: int,
    training_mean: float | None,
) -> tuple:
    train_df, test_df = map(features.where, _fold_conditions(spec, start))
    if not (train_rows and test_rows):
        return train_rows, test_rows, None, None, None
    baseline_mae = F.avg(F.abs(F.col(spec.target) - training_mean)).alias(
        "baseline_mae"
    )
    scored_df = ForecastModel.fit(spec, train_df).predict(test_df)
    metrics = scored_df.agg(
        baseline_mae, *error_metrics(spec.target, spec.prediction)
    ).first()
    return train_rows, test_rows, metrics.baseline_mae, metrics.mae, metrics.rmse
