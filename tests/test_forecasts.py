"""Tests for forecast model behaviour. Full-size models and their accuracy are covered by the training run tests.

These tests do not depend on the number of trees, so they train small ensembles.
"""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import rows_of, select, to_pandas
from tests.deliveries import day
from tillroll.jobs import dashboard, features, forecasts
from tillroll.models import groves
from tillroll.models.forecast import Forecast, ForecastModel
from tillroll.models.predictors import fit_preprocessing
from tillroll.models.specs import (
    DAILY_SALES,
    PRODUCT_DEMAND,
    STORE_REVENUE,
    WEEKLY_SALES,
)
from tillroll.runtime import materialize

NUM_TREES = 5
STORE_SPEC = STORE_REVENUE.with_trees(NUM_TREES)


@pytest.fixture(scope="module")
def store_features(spark, medium_dir):
    return materialize(features.store_revenue_features(spark, medium_dir))


@pytest.fixture(scope="module")
def store_forecast(store_features):
    return Forecast.train(STORE_SPEC, store_features)


@pytest.mark.parametrize(
    ("job", "spec", "series"),
    [
        (forecasts.daily_sales_forecast, DAILY_SALES, "network_days"),
        (forecasts.weekly_sales_forecast, WEEKLY_SALES, "network_weeks"),
        (forecasts.store_revenue_forecast, STORE_REVENUE, "store_days"),
        (forecasts.product_demand_forecast, PRODUCT_DEMAND, "product_days"),
    ],
)
def test_forecast_returns_held_out_rows_and_writes_metrics(
    spark, small_dir, out, job, spec, series
):
    grain = [*spec.keys, spec.date]
    actual = to_pandas(job(spark, small_dir, out, spec.with_trees(NUM_TREES)), *grain)
    expected = select(
        small_dir,
        f"""
        SELECT {", ".join(grain)}, {spec.target} FROM {series}
        QUALIFY epoch({spec.date}) > quantile_cont(epoch({spec.date}), 0.8) OVER () ORDER BY ALL
        """,
    )
    assert actual.drop(columns=spec.prediction).equals(expected)
    errors = actual[spec.target] - actual[spec.prediction]
    mse = (errors**2).mean()
    r2 = 1 - mse / np.var(expected[spec.target])
    expected_metrics = {"mae": errors.abs().mean(), "rmse": mse**0.5, "r2": r2}
    saved_metrics = json.loads(
        Path(out, "models", f"{spec.name}_metrics.json").read_text()
    )
    assert saved_metrics == pytest.approx(expected_metrics, abs=1e-4)


def test_fit_is_independent_of_held_out_values_and_partitioning(
    store_features, store_forecast
):
    first_test_day = store_forecast.held_out.agg(F.min("order_date")).first()[0]
    scale_factor = F.when(F.col("order_date") >= first_test_day, 1000).otherwise(1)
    perturbed_df = store_features.withColumns(
        {name: F.col(name) * scale_factor for name in ("revenue", "quantity")}
    )
    refitted = Forecast(
        Forecast.train(STORE_SPEC, perturbed_df.repartition(5)).model,
        store_forecast.held_out,
    )
    assert rows_of(refitted.predictions) == rows_of(store_forecast.predictions)


def test_save_and_load_preserves_predictions_including_unseen_stores(
    spark, store_forecast, out
):
    unseen_store = {
        "store_id": F.lit(404),
        "city": F.lit(None).cast("string"),
        "revenue_lag_7": F.lit(None),
    }
    input_df = store_forecast.held_out.unionByName(
        store_forecast.held_out.withColumns(unseen_store)
    )
    store_forecast.model.save(out)
    predicted = rows_of(
        ForecastModel.load(spark, STORE_SPEC, out).predict(input_df),
        "predicted_revenue",
    )
    assert predicted == rows_of(
        store_forecast.model.predict(input_df), "predicted_revenue"
    )
    assert np.isfinite(predicted).all()


def test_prediction_is_mean_of_all_trees_across_subforests(
    spark, store_features, monkeypatch, out
):
    monkeypatch.setattr(groves, "LARGEST_GROVE", 1_000)
    train_df = materialize(store_features.orderBy("order_date", "store_id").limit(400))
    for trees in (7, NUM_TREES):
        ForecastModel.fit(STORE_SPEC.with_trees(trees), train_df).save(out)
    model = ForecastModel.load(spark, STORE_SPEC, out)
    trees = [
        tree
        for subforest in model.groves
        for tree in subforest.open(spark).stages[0].trees
    ]
    assert [subforest.trees for subforest in model.groves] == [3, 2]
    assert len(list(Path(out).glob("*/groves/*"))) == 2
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == NUM_TREES
    for row in model.preparation.transform(model.predict(train_df)).take(3):
        assert row.predicted_revenue == pytest.approx(
            np.mean([tree.predict(row.features) for tree in trees])
        )


def test_one_hot_encoding_keeps_all_levels_and_encodes_unseen_as_zeros(store_features):
    spec = STORE_SPEC.with_indicators()
    preprocessor = fit_preprocessing(spec, store_features)
    num_levels = sum(
        store_features.agg(
            *[F.count_distinct(name) for name in spec.categories]
        ).first()
    )
    vector = (
        preprocessor.transform(store_features.withColumn("store_id", F.lit(404)))
        .first()
        .features
    )
    indicators = vector.toArray()[len(spec.amounts) + len(spec.calendar) :]
    assert (len(indicators), indicators.sum()) == (num_levels, len(spec.categories) - 1)


def test_leak_free_forecast_does_not_use_target_day_data(spark, chain):
    for offset in range(40):
        last_line = chain.sale(day(offset), quantity=1 + offset % 7)
    before = to_pandas(
        forecasts.leak_free_store_forecast(spark, chain.write(), STORE_SPEC),
        "order_date",
    )
    last_line["quantity"] = 1
    after = to_pandas(
        forecasts.leak_free_store_forecast(spark, chain.write(), STORE_SPEC),
        "order_date",
    )
    assert list(after["order_date"]) == [day(offset) for offset in range(32, 41)]
    assert list(after["revenue"].isna()) == [False] * 8 + [True]
    assert list(after["predicted_revenue"][:8]) == list(before["predicted_revenue"][:8])
    assert (before["revenue"] - before["predicted_revenue"]).abs().mean() < 0.5


def test_backtest_trains_each_fold_on_prior_data_and_beats_mean_baseline(
    spark, medium_dir
):
    spec = PRODUCT_DEMAND.with_trees(NUM_TREES)
    folds = to_pandas(
        forecasts.product_demand_backtest(spark, medium_dir, spec), "fold"
    )
    days = select(
        medium_dir, "SELECT order_date, quantity, latest.sale FROM product_days, latest"
    )
    assert list(folds["test_start"]) == [
        days["sale"][0] - timedelta(days_ago) for days_ago in (89, 59, 29)
    ]
    for fold in folds.itertuples():
        train = days["quantity"][days["order_date"] < fold.test_start]
        test = days["quantity"][
            days["order_date"].between(fold.test_start, fold.test_start + timedelta(29))
        ]
        assert (fold.train_rows, fold.test_rows) == (len(train), len(test))
        assert fold.baseline_mae == pytest.approx((test - train.mean()).abs().mean())
        assert fold.mae < min(fold.rmse, 0.8 * fold.baseline_mae)


@pytest.mark.parametrize(("freak_sale", "tolerance"), [(0.0, 0.05), (500_000.0, 0.25)])
def test_outlook_captures_weekly_seasonality_and_trend(
    spark, chain, freak_sale, tolerance
):
    def compute_revenue(offset: int) -> float:
        return (1000 + offset) * (2.0 if day(offset).weekday() >= 5 else 1.0)

    for offset in range(200):
        chain.sale(day(offset), compute_revenue(offset))
    chain.sale(day(100), freak_sale)
    outlook = to_pandas(
        forecasts.seven_day_revenue_outlook(spark, chain.write()), "horizon"
    )
    assert list(outlook["order_date"]) == [day(offset) for offset in range(200, 207)]
    np.testing.assert_allclose(
        outlook["recent_mean"], np.mean([compute_revenue(n) for n in range(172, 200)])
    )
    np.testing.assert_allclose(
        outlook["predicted_revenue"],
        [compute_revenue(n) for n in range(200, 207)],
        tolerance,
    )


def test_outlook_learns_recurring_fivefold_peak(spark, chain):
    # Saturday revenue is five times the overall daily mean.
    revenues = [
        1500.0 if day(offset).weekday() == 5 else 100.0 for offset in range(207)
    ]
    for offset, revenue in enumerate(revenues[:200]):
        chain.sale(day(offset), revenue)
    outlook = to_pandas(
        forecasts.seven_day_revenue_outlook(spark, chain.write()), "horizon"
    )
    np.testing.assert_allclose(outlook["predicted_revenue"], revenues[200:], rtol=0.05)


def test_weekly_demand_learns_peak_shared_across_products(spark, chain):
    for product_id in range(2, 12):
        chain.product(product_id)
        chain.sale(day(0), product_id=product_id, quantity=20 * product_id)
        chain.sale(day(7), product_id=product_id, quantity=100 * product_id)
    chain.sale(day(7), quantity=100)
    demand_df = forecasts.store_product_weekly_demand(spark, chain.write()).where(
        "product_id = 1"
    )
    assert demand_df.first().predicted_quantity == pytest.approx(500, rel=0.05)


@pytest.mark.parametrize(
    ("growth", "spike", "lowest", "highest"), [(0.0, 200.0, -10, 10), (2.0, 0.0, 1, 20)]
)
def test_expected_momentum_tracks_trend_and_ignores_last_day_spike(
    spark, chain, growth, spike, lowest, highest
):
    for offset in range(120):
        chain.sale(day(offset), 100.0 + growth * offset + spike * (offset == 119))
    assert (
        lowest
        < dashboard.sales_momentum(spark, chain.write()).first().expected_momentum_pct
        < highest
    )


def test_weekly_demand_beats_naive_baseline(spark, medium_dir, tmp_path):
    last_sale_date = select(medium_dir, "FROM latest")["sale"][0]
    for table in ("order_items", "stores", "products"):
        (tmp_path / f"{table}.parquet").symlink_to(Path(medium_dir, f"{table}.parquet"))
    orders_df = spark.read.parquet(f"{medium_dir}/store_orders.parquet")
    train_orders_df = orders_df.where(
        F.col("order_date") <= last_sale_date - timedelta(7)
    )
    train_orders_df.write.parquet(f"{tmp_path}/store_orders.parquet")
    keys = ["store_id", "product_id"]
    predicted = to_pandas(
        forecasts.store_product_weekly_demand(spark, str(tmp_path)), *keys
    )
    actuals = select(
        medium_dir,
        """
        SELECT store_id, product_id,
            coalesce(sum(quantity) FILTER (age < 7), 0)::BIGINT AS next_week,
            coalesce(sum(quantity) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS last_week,
            coalesce(sum(quantity) FILTER (age BETWEEN 7 AND 34), 0)::BIGINT AS quantity_last_28d
        FROM (SELECT *, sale - order_date AS age FROM dated, latest)
        SEMI JOIN stores USING (store_id) SEMI JOIN products USING (product_id)
        GROUP BY ALL HAVING max(age) >= 7 ORDER BY ALL
        """,
    )
    assert predicted.drop(columns="predicted_quantity").equals(
        actuals[[*keys, "quantity_last_28d"]]
    )
    mse = ((predicted["predicted_quantity"] - actuals["next_week"]) ** 2).mean()
    assert mse < ((actuals["last_week"] - actuals["next_week"]) ** 2).mean()
    assert mse < actuals["next_week"].var()


def test_outlier_order_does_not_distort_demand_for_other_products(spark, chain):
    for product_id in range(2, 22):
        chain.product(product_id)
        for week in range(30):
            chain.sale(
                day(7 * week), product_id=product_id, quantity=product_id + week % 2
            )
    chain.sale(day(70), product_id=2, quantity=1_000_000)
    demand = to_pandas(
        forecasts.store_product_weekly_demand(spark, chain.write()), "product_id"
    )[1:]
    np.testing.assert_allclose(
        demand["predicted_quantity"], demand["product_id"], rtol=0.2, atol=2
    )


def test_forecasts_handle_single_sale(spark, chain, out):
    chain.sale(day(0), 2.0, quantity=3)
    data_dir = chain.write()
    assert forecasts.store_revenue_forecast(spark, data_dir, out, STORE_SPEC).isEmpty()
    assert (
        forecasts.tomorrow_store_revenue(spark, data_dir, out, spec=STORE_SPEC).count()
        == 1
    )
    assert (
        rows_of(
            forecasts.seven_day_revenue_outlook(spark, data_dir), "predicted_revenue"
        )
        == [(6.0,)] * 7
    )
    assert rows_of(forecasts.store_product_weekly_demand(spark, data_dir)) == [
        (1, 1, 3, 3.0)
    ]


def test_constant_demand_yields_constant_forecast(spark, chain):
    for week in range(4):
        chain.sale(day(7 * week), quantity=3)
    predicted = (
        forecasts.store_product_weekly_demand(spark, chain.write())
        .first()
        .predicted_quantity
    )
    assert predicted == pytest.approx(3)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (forecasts.leak_free_store_forecast, 0),
        (forecasts.product_demand_backtest, 3),
        (forecasts.seven_day_revenue_outlook, 0),
        (forecasts.store_product_weekly_demand, 0),
    ],
)
def test_empty_input_yields_no_predictions(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows
