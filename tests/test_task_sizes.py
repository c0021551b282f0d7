"""Tests that task count, not task size, grows with the input, even with few configured shuffle partitions."""

from functools import partial

import pytest
from tests.growth import capture_stages, build_uniform_delivery
from tillroll.jobs import customers, features, forecasts, reports, sales, warehouse
from tillroll.models import specs
from tillroll.operators import skew

NUM_ORDERS = 4_000
ROWS_PER_PARTITION = 400

JOBS = [
    customers.customer_favourite_products,
    features.tomorrow_product_features,
    sales.product_daily_demand,
    features.product_demand_features,
    features.temporal_holdout_split,
    sales.sales_trajectory,
    warehouse.store_month_mart_refresh,
    warehouse.fact_sales_merge,
    features.store_product_advanced_features,
    sales.weekly_sales,
    features.weekly_sales_features,
    sales.daily_sales,
    features.daily_sales_features,
    reports.category_leaderboard,
    reports.category_trends,
]


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory) -> str:
    return build_uniform_delivery(tmp_path_factory.mktemp("steady"), NUM_ORDERS).write()


@pytest.fixture
def assert_small_tasks(spark, configured, monkeypatch):
    """Return a helper that runs an action and asserts that each stage's mean shuffle read per task is bounded."""
    configured({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(skew, "PROBED_SHARE", 0.2)
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", ROWS_PER_PARTITION)

    def check_task_sizes(action) -> None:
        max_task_rows = max(
            stage.shuffleReadRecords() / stage.numTasks()
            for stage in capture_stages(spark, action)
        )
        assert 0 < max_task_rows <= 2.5 * ROWS_PER_PARTITION

    return check_task_sizes


def test_lines_and_orders_are_shuffled_once_each_into_small_tasks(
    spark, steady_dir, assert_small_tasks, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_small_tasks(sales.order_totals(spark, steady_dir).collect)
    stages = capture_stages(spark, sales.order_totals(spark, steady_dir).collect)
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 2 * NUM_ORDERS


@pytest.mark.parametrize(
    "job",
    [
        forecasts.store_product_weekly_demand,
        forecasts.seven_day_revenue_outlook,
        partial(forecasts.weekly_sales_forecast, spec=specs.WEEKLY_SALES.with_trees(2)),
        partial(forecasts.daily_sales_forecast, spec=specs.DAILY_SALES.with_trees(2)),
    ],
)
def test_forecast_builds_time_series_in_small_tasks(
    spark, steady_dir, assert_small_tasks, job
):
    assert_small_tasks(lambda: job(spark, steady_dir).collect())
