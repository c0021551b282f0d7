"""Compare sketch-based estimates with exact results, using enough rows for the sketches to become approximate."""

import math
import random

import pytest

from tests.comparing import select, to_pandas
from tests.deliveries import DeliveryBuilder, day
from tillroll.jobs import customers, reports


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    delivery = DeliveryBuilder(tmp_path_factory.mktemp("crowded"))
    delivery.store(1)
    delivery.store(2)
    # Leave a four-month gap in sales so that even the 90-day count drops to zero.
    open_days = [*range(70), *range(200, 260)]
    for _ in range(40_000):
        ids = {
            "store_id": rng.choice([1, 1, 1, 2]),
            "customer_id": rng.randrange(25_000),
        }
        delivery.sale(
            day(rng.choice(open_days)), round(rng.lognormvariate(2, 1), 2), **ids
        )
    return delivery.write()


@pytest.fixture(params=["crowded", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def assert_within_five_percent(estimated, exact, keys: list[str]) -> None:
    assert estimated[keys].equals(exact[keys])
    for column in exact.columns.drop(keys):
        assert ((estimated[column] - exact[column]).abs() <= 0.05 * exact[column]).all()


def test_monthly_and_cumulative_store_customers_are_within_five_percent(
    spark, data_dir
):
    exact = select(
        data_dir,
        """
        WITH visits AS (
            SELECT DISTINCT store_id, date_trunc('month', order_date)::DATE AS order_month, customer_id
            FROM store_orders WHERE COLUMNS('store_id|customer_id|order_date') IS NOT NULL
        )
        SELECT m.store_id, m.order_month, count(*) FILTER (v.order_month = m.order_month) AS customers,
            count(DISTINCT customer_id) AS customers_to_date
        FROM (SELECT DISTINCT store_id, order_month FROM visits) m
        JOIN visits v ON v.store_id = m.store_id AND v.order_month <= m.order_month
        GROUP BY ALL ORDER BY ALL
        """,
    )
    keys = ["store_id", "order_month"]
    estimated = to_pandas(customers.approx_store_customers(spark, data_dir), *keys)
    assert_within_five_percent(estimated, exact, keys)


def test_rolling_active_customers_are_within_five_percent_for_every_date(
    spark, data_dir
):
    exact = select(
        data_dir,
        """
        WITH visits AS (FROM store_orders WHERE customer_id IS NOT NULL)
        SELECT calendar_date,
            count(DISTINCT customer_id) FILTER (calendar_date - order_date < 30) AS active_30d,
            count(DISTINCT customer_id) AS active_90d
        FROM (
            SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            FROM visits
        ) days (calendar_date)
        LEFT JOIN visits ON order_date BETWEEN calendar_date - 89 AND calendar_date
        GROUP BY ALL ORDER BY ALL
        """,
    )
    estimated = to_pandas(
        customers.approx_active_customers(spark, data_dir), "calendar_date"
    )
    assert_within_five_percent(estimated, exact, ["calendar_date"])


def test_order_value_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = select(
        data_dir,
        """
        SELECT store_id, list(value ORDER BY value) AS order_values
        FROM (SELECT store_id, order_id, coalesce(sum(amount), 0)::DOUBLE AS value FROM sold GROUP BY ALL)
        SEMI JOIN stores USING (store_id) GROUP BY ALL ORDER BY ALL
        """,
    )
    estimated = to_pandas(
        reports.approx_order_value_quartiles(spark, data_dir), "store_id"
    )
    assert list(estimated["store_id"]) == list(exact["store_id"])
    for store, values in zip(
        estimated.itertuples(), exact["order_values"], strict=True
    ):
        assert store.orders == len(values)
        for quantile, estimate in {
            0.25: store.p25,
            0.5: store.p50,
            0.75: store.p75,
        }.items():
            allowed_range = values[
                math.floor((quantile - 0.01) * len(values)) : math.ceil(
                    (quantile + 0.01) * len(values)
                )
            ]
            assert allowed_range[0] <= estimate <= allowed_range[-1]
