"""Tests for preparing training data for forests whose subtrees are trained in Spark tasks."""

from pyspark.sql import functions as F

from tillroll.models import branches, forecast
from tillroll.models.forecast import ForecastModel
from tillroll.models.specs import BranchedForest, ForecastSpec

SPEC = ForecastSpec(
    "units", "quantity", BranchedForest(trees=2), amounts=("orders",), calendar=()
)


def days(spark, num_dates: int):
    """Generate 400 synthetic rows in four partitions, spanning `num_dates` dates, with quantity = 2 * orders."""
    columns = (
        f"date_from_unix_date(id % {num_dates}) AS order_date",
        "id DIV 100 AS orders",
        "2 * (id DIV 100) AS quantity",
    )
    return spark.range(400, numPartitions=4).selectExpr(*columns)


def test_preprocessing_preserves_input_partitions(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        forecast,
        "fit_groves",
        lambda learner, train_df, num_rows: captured_dfs.append(train_df),
    )
    ForecastModel.fit(SPEC, days(spark, 400))
    assert captured_dfs[0].select(F.spark_partition_id()).distinct().count() == 4


def test_forest_is_unchanged_when_duplicate_keys_exceed_block_size(spark, monkeypatch):
    def fit_trees() -> list:
        return ForecastModel.fit(SPEC, days(spark, 5)).groves.frame.collect()

    expected = fit_trees()
    monkeypatch.setattr(branches, "BLOCK_ROWS", 30)
    monkeypatch.setattr(branches, "BRANCH_ROWS", 30)
    assert fit_trees() == expected
