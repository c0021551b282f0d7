"""Tests for the pipeline steps around forecast training: which rows they process and which run concurrently."""

from threading import Semaphore

import pytest

from tests.comparing import rows_of
from tests.growth import capture_stages, build_uniform_delivery
from tillroll.jobs import dashboard
from tillroll.models import evaluation, specs
from tillroll.models.forecast import ForecastModel
from tillroll.plans import series
from tillroll.sources.delivery import Delivery

STORES = specs.STORE_REVENUE.with_trees(2)
PRODUCTS = specs.PRODUCT_DEMAND.with_trees(2)


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory) -> str:
    return build_uniform_delivery(tmp_path_factory.mktemp("steady"), 130).write()


def test_next_day_lags_only_process_lookback_window(spark, steady_dir, monkeypatch):
    source = Delivery(spark, steady_dir)
    row_counts = []
    with_lags = series.with_lags
    panel = series.store_panel(
        source.lines, source.orders, source.stores
    ).materialized()
    latest_df = panel.features().orderBy("order_date", ascending=False).limit(1)
    monkeypatch.setattr(
        series,
        "with_lags",
        lambda df, *args: row_counts.append(df.count()) or with_lags(df, *args),
    )
    assert rows_of(panel.carried_forward(), *series.STORE.lags.names) == rows_of(
        latest_df, *series.STORE.lags.names
    )
    assert row_counts == [15]


def test_dashboard_scores_forecasts_concurrently_with_segmentation(
    spark, steady_dir, monkeypatch
):
    predict_calls = Semaphore(0)
    original_predict = ForecastModel.predict
    original_audiences = dashboard._audiences

    def build_audiences_and_wait(analysis):
        result = original_audiences(analysis)
        assert all(predict_calls.acquire(timeout=120) for _ in range(3))
        return result

    monkeypatch.setattr(
        ForecastModel,
        "predict",
        lambda model, df: predict_calls.release() or original_predict(model, df),
    )
    monkeypatch.setattr(dashboard, "_audiences", build_audiences_and_wait)
    (summary,) = dashboard.dashboard_refresh(
        spark, steady_dir, None, STORES, PRODUCTS
    ).collect()
    assert summary.projected_revenue > 0 and summary.demand_r2 <= 1


def test_backtest_counts_all_folds_in_one_pass(spark, steady_dir):
    source = Delivery(spark, steady_dir)
    panel = series.product_panel(
        source.lines, source.orders, source.products
    ).materialized()

    def count_stages(num_folds: int) -> int:
        return len(
            capture_stages(
                spark, lambda: evaluation.backtest(PRODUCTS, panel, num_folds)
            )
        )

    # Only the last fold has earlier rows to train on.
    assert count_stages(5) == count_stages(1)
