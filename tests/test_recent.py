"""Tests for reports on recent weeks, which must filter out older order lines before shuffling."""

import pytest

from tests.comparing import assert_matches_sql
from tests.deliveries import DeliveryBuilder, day
from tillroll.jobs import reports, sales
from tillroll.operators import lookup

NUM_ORDERS = 4_000

JOBS = [
    sales.sales_trajectory,
    reports.category_leaderboard,
    reports.category_trends,
]


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory) -> str:
    """Write synthetic orders spanning 800 days, with IDs uncorrelated with their dates."""
    builder = DeliveryBuilder(tmp_path_factory.mktemp("scattered"))
    builder.store(1)
    builder.product(1)
    builder.customer(1)
    for i in range(NUM_ORDERS):
        builder.sale(day(i * 337 % 800), quantity=1 + i % 3)
    return builder.write()


@pytest.fixture(autouse=True)
def too_many_orders_to_broadcast(configured, monkeypatch):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 10)


def test_bitmap_filter_false_positives_do_not_affect_results(
    spark, scattered_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "SIEVE_BITS", 509)
    assert_matches_sql(
        sales.sales_trajectory(spark, scattered_dir), "sales_trajectory", scattered_dir
    )
