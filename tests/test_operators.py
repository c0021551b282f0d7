import itertools
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import rows_of, to_pandas
from tests.deliveries import NOON, day
from tillroll.operators import lookup, preparation
from tillroll.operators.history import versions
from tillroll.operators.holdout import error_metrics, with_split
from tillroll.operators.lookup import KeyFilter
from tillroll.operators.ordering import (
    PIECE,
    sort_with_partition_positions,
    latest_per_key,
    top_n,
    with_row_index,
)
from tillroll.operators.preparation import Indicators, Scaling, band_edges, medians
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.skew import has_hot_key
from tillroll.operators.timeseries import (
    LagSpec,
    as_of_join,
    fill_gaps,
    next_period_lags,
    with_lags,
)
from tillroll.runtime import create_local_df


@pytest.fixture
def many_pieces(configured):
    """Disable AQE partition coalescing so that keys span partition boundaries, as they do at scale."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.integers(-50, 50), min_size=1, max_size=30),
    fraction=st.floats(0, 1),
)
def test_quantiles_interpolate_linearly(spark, values, fraction):
    df = create_local_df(spark, [(value,) for value in [*values, None]], "value bigint")
    assert exact_quantiles(df, [("value", fraction)]) == [
        pytest.approx(np.quantile(values, fraction))
    ]


def test_quantiles_are_exact_when_input_exceeds_sketch_size(spark):
    samples = np.random.default_rng(1).lognormal(size=60_000)
    pdf = pd.DataFrame(
        {"spread": samples, "lumpy": np.where(samples < 1.1, 1.0, samples)}
    )
    quantile_specs = list(itertools.product(pdf, (0.0, 0.25, 0.5, 0.9)))
    actual = exact_quantiles(spark.createDataFrame(pdf), quantile_specs)
    assert actual == pytest.approx(
        [pdf[name].quantile(fraction) for name, fraction in quantile_specs], rel=1e-12
    )


def test_medians_interpolate_and_skip_all_null_columns(spark):
    df = create_local_df(
        spark, [(1.0, None), (4.0, None), (None, None)], "some double, none double"
    )
    assert medians(df, ["some", "none"]) == {"some": 2.5}


def test_band_edges_cover_long_tail_and_are_robust_to_outliers(spark):
    value_expr = "CASE WHEN id = 0 THEN 1e12 WHEN id < 100 THEN id * 1000 ELSE id % 50 END AS value"
    edges = band_edges(spark.range(10_000).selectExpr(value_expr), {"value": 32})[
        "value"
    ]
    assert len(edges) < 32
    assert sum(edge > 1000 for edge in edges) >= 5
    assert sum(edge < 50 for edge in edges) >= 15


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_local_df(
        spark,
        [(1.0, 0.1), (5.0, 0.1), (1.0, 0.1), (5.0, 0.1)],
        "varied double, flat double",
    )
    scaled_df = df.select(Scaling.fit(df, df.columns).scaled())
    assert rows_of(scaled_df.distinct()) == [(-1.0, 0.0), (1.0, 0.0)]


@pytest.mark.parametrize("broadcast_bytes", [preparation.BROADCAST_BYTES, 0])
def test_indicators_sort_ids_numerically_fill_nulls_and_ignore_unseen_values(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(preparation, "BROADCAST_BYTES", broadcast_bytes)
    schema = "id bigint, town string"
    encoder = Indicators.fit(
        create_local_df(spark, [(10, "b"), (9, "a"), (10, None)], schema),
        ["id", "town"],
    )
    encoded_df = encoder.apply(
        create_local_df(spark, [(9, "b"), (10, None), (11, "c")], schema)
    )
    assert encoder.width == 4
    assert rows_of(encoded_df) == [
        (9, "b", 0, 3),
        (10, None, 1, 2),
        (11, "c", None, None),
    ]


def test_sort_splits_skewed_key_across_partitions(spark, many_pieces):
    df = spark.range(4_000).select(
        F.when(F.col("id") < 3_000, 0).otherwise(F.col("id")).alias("key"), "id"
    )
    partition_sizes_df = (
        sort_with_partition_positions(df, "key", "id").groupBy(PIECE).count()
    )
    assert max(size for _, size in rows_of(partition_sizes_df)) < 1_000


@pytest.mark.parametrize(("one_in", "is_hot"), [(3, True), (100, False)])
def test_has_hot_key_detects_partition_skew(spark, one_in, is_hot):
    df = spark.range(200_000).selectExpr(f"if(id % {one_in} = 0, 0, id) AS key")
    assert has_hot_key(df, "key") == is_hot


def test_row_index_is_contiguous_and_follows_sort_order(spark, many_pieces):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("value"))
    assert rows_of(with_row_index(df, "index", "value")) == [
        (value, value) for value in range(500)
    ]


def test_top_n_returns_first_n_rows_with_rank(spark):
    assert rows_of(top_n(spark.range(50), 2, F.desc("id"))) == [(1, 49), (2, 48)]


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    df = create_local_df(
        spark,
        [(1, None, "old"), (1, 5, None), (2, None, "one")],
        "key int, at int, v string",
    )
    assert rows_of(latest_per_key(df, ["key"], ["at"])) == [
        (1, 5, None),
        (2, None, "one"),
    ]


def test_scd2_versions_match_sequential_reference(spark, many_pieces):
    rng = random.Random(3)
    change_log = []
    expected = []
    # Key 1 spans most partitions, and its value is unchanged across several consecutive ones.
    for key, values in {
        1: [*rng.choices("abX", k=60), *"a" * 150, *"Xb"],
        2: "Xaa",
        3: "abX",
    }.items():
        entries = [
            (NOON + timedelta(offset) if offset else None, value)
            for offset, value in enumerate(values)
        ]
        change_log += [(key, ts, value == "X", value) for ts, value in entries]
        changes = [
            next(run) for _, run in itertools.groupby(entries, lambda entry: entry[1])
        ]
        end_times = [ts for ts, _ in changes[1:]] + [None]
        non_deleted = [
            (value, ts, end)
            for (ts, value), end in zip(changes, end_times, strict=True)
            if value != "X"
        ]
        expected += [
            (key, number, *version, version[2] is None)
            for number, version in enumerate(non_deleted, 1)
        ]
    df = create_local_df(
        spark,
        change_log,
        "key int, changed_at timestamp_ntz, is_deleted boolean, value string",
    )
    assert rows_of(versions(df, "key", ["value"])) == expected


def test_lags_and_rolling_means_are_row_based_and_require_full_window(spark):
    rows = [
        (key, day(n * n), float(n * key))
        for key, length in ((1, 20), (2, 5))
        for n in range(length)
    ]
    series_df = create_local_df(spark, rows, "key int, order_date date, sold double")
    result_pdf = to_pandas(
        with_lags(series_df, LagSpec("sold"), ["key"]), "key", "order_date"
    )
    sold_by_key = result_pdf.groupby("key")["sold"]
    np.testing.assert_array_equal(result_pdf["sold_lag_7"], sold_by_key.shift(7))
    expected_means = sold_by_key.shift(1).groupby(result_pdf["key"]).rolling(14).mean()
    np.testing.assert_allclose(result_pdf["sold_rolling_14"], expected_means)


def test_next_period_lags_include_latest_row(spark):
    series_df = create_local_df(
        spark,
        [(1, day(2 * n), n) for n in range(3)],
        "key int, order_date date, sold int",
    )
    lags_df = next_period_lags(
        series_df, LagSpec("sold", steps=(1, 3, 4), spans=(2, 4)), ["key"]
    )
    assert rows_of(lags_df) == [(1, day(4), 2, 0, None, 1.5, None)]


def test_fill_gaps_adds_daily_rows_across_dst_transitions(spark):
    series_df = create_local_df(
        spark, [(day(0), 1), (day(365), 2)], "at date, value int"
    )
    gap_rows = [(day(offset), None) for offset in range(1, 365)]
    assert rows_of(fill_gaps(series_df, "at", step_days=1)) == [
        (day(0), 1),
        *gap_rows,
        (day(365), 2),
    ]


def test_as_of_join_uses_state_effective_on_event_date(spark):
    events_df = create_local_df(
        spark, [(1, day(0)), (1, day(2)), (1, day(9)), (2, day(9))], "key int, at date"
    )
    states_df = create_local_df(
        spark, [(1, day(2), "a"), (1, day(5), "b")], "key int, at date, tier string"
    )
    joined_df = as_of_join(events_df, states_df, "key", "at", "tier")
    assert [tier for *_, tier in rows_of(joined_df)] == [None, "a", "b", None]


@pytest.mark.parametrize(
    ("broadcast_rows", "narrowed"), [(10, [(3,), (5,)]), (0, [(3,), (4,), (5,)])]
)
def test_key_filter_supports_exact_matching_and_broadcasts_only_small_batches(
    spark, monkeypatch, broadcast_rows, narrowed
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    key_filter = KeyFilter(
        create_local_df(spark, [(3,), (5,), (5,)], "id bigint"), "id"
    )
    assert rows_of(key_filter.rows_of(spark.range(9))) == [(3,), (5,)]
    assert rows_of(key_filter.narrow(spark.range(9))) == narrowed


def test_split_cutoff_weights_dates_by_row_count(spark):
    rows = [(key, day(0)) for key in range(9)] + [(0, day(10)), (0, day(20))]
    split_df = with_split(
        create_local_df(spark, rows, "key int, order_date date"), ["key"]
    )
    holdout_rows = rows_of(
        split_df.where("split = 'test'"), "order_date", "used_fallback"
    )
    assert holdout_rows == [(day(10), False), (day(20), False)]


def test_split_falls_back_to_row_position_when_no_date_follows_cutoff(spark):
    rows = [(key, day(offset)) for key in range(5) for offset in (0, 1)]
    split_df = with_split(
        create_local_df(spark, rows, "key int, order_date date"), ["key"]
    )
    assert rows_of(split_df.where("split = 'test'"), "key", "used_fallback") == [
        (4, True),
        (4, True),
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(0.0, 1.0), (4.0, 3.0)], (2, 1.0, 1.0, 0.75)),
        ([(2.0, 2.0), (2.0, 2.0)], (2, 0.0, 0.0, 1.0)),
        ([(2.0, 5.0), (2.0, 5.0)], (2, 3.0, 3.0, 0.0)),
        ([], (0, None, None, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    df = create_local_df(spark, pairs, "actual double, predicted double")
    assert tuple(df.agg(*error_metrics("actual", "predicted")).first()) == expected
