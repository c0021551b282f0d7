"""Time-based train/test splitting and error metrics for the holdout set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_row_index

TRAIN_FRACTION = 0.8
TRAIN, TEST = "train", "test"


def with_split(
    series_df: DataFrame, keys: Sequence[str] = (), date_col: str = "order_date"
) -> DataFrame:
    """Add ``cutoff_day``, ``split`` and ``used_fallback`` to a materialised series.

    Rows up to the 0.8 quantile of all rows' dates, in epoch days, form the training set; later rows form the test
    set. If the cutoff falls on the last date, the first 80% of rows by key and date are used for training instead.
    """
    epoch_day = F.unix_date(date_col)
    # The exact percentile keeps one counter per distinct value, so here one per calendar day.
    cutoff, last_day, num_rows = series_df.agg(
        F.percentile(epoch_day, TRAIN_FRACTION), F.max(epoch_day), F.count("*")
    ).first()
    cutoff_day = F.lit(cutoff).cast("double")
    used_fallback = num_rows > 0 and cutoff >= last_day
    df, is_train = series_df, epoch_day <= cutoff_day
    if used_fallback:
        df = with_row_index(series_df, "row_index", *keys, date_col)
        is_train = F.col("row_index") < max(1, int(num_rows * TRAIN_FRACTION))
    return df.select(
        *series_df.columns,
        cutoff_day.alias("cutoff_day"),
        F.when(is_train, TRAIN).otherwise(TEST).alias("split"),
        F.lit(used_fallback).alias("used_fallback"),
    )


def get_training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == TRAIN)


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == TEST)


def error_metrics(actual_col: str, predicted_col: str) -> list[Column]:
    """Return aggregates for ``test_rows``, ``mae``, ``rmse`` and ``r2``; the last three are null for empty input.

    A constant target has no variance to explain: r2 is then 1 for exact predictions and otherwise 0.
    """
    error = F.col(actual_col) - F.col(predicted_col)
    mse = F.avg(error * error)
    is_constant = F.min(actual_col) == F.max(actual_col)
    r2 = 1 - F.try_divide(mse, F.var_pop(actual_col))
    return [
        F.count("*").alias("test_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(is_constant, (mse == 0).cast("double")).otherwise(r2).alias("r2"),
    ]
