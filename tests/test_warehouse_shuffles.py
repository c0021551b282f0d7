"""Tests that a small change does not shuffle the entire warehouse."""

import pytest

from tests.comparing import assert_matches_sql, rows_of
from tests.deliveries import day
from tests.growth import capture_stages, build_uniform_delivery
from tillroll.jobs.marts import warehouse_marts
from tillroll.operators import lookup
from tillroll.runtime import create_local_df
from tillroll.sources.delivery import Delivery
from tillroll.warehouse import tables
from tillroll.warehouse.current import Warehouse

NUM_ORDERS = 3_000


@pytest.fixture(autouse=True)
def as_if_large(configured, monkeypatch):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(tables, "SIFTED_FROM_BYTES", 0)


def test_subsequent_load_and_marts_limit_shuffling_of_history(spark, tmp_path, out):
    chain = build_uniform_delivery(tmp_path / "delivery", NUM_ORDERS)
    warehouse = Warehouse(spark, out)
    warehouse.load(Delivery(spark, chain.write()).source_tables())
    chain.sale(day(50))
    data_dir = chain.write()

    def count_table_shuffles(action) -> float:
        return (
            sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))
            / NUM_ORDERS
        )

    # Incoming orders and line IDs each require a join against the stored ones.
    assert (
        count_table_shuffles(
            lambda: warehouse.load(Delivery(spark, data_dir).source_tables())
        )
        < 4.5
    )
    assert count_table_shuffles(lambda: warehouse_marts(spark, out)) < 1.5
    for name, mart_df in warehouse.marts().items():
        assert_matches_sql(mart_df, name, data_dir)


def test_upsert_preserves_unchanged_rows_on_bitmap_collision(spark, out):
    schema = "key bigint, value string"
    table = tables.UpsertTable(spark, out, "notes", schema, ["key"], bucket_by="key")
    initial = dict.fromkeys(
        [
            None,
            -1,
            0,
            63,
            64,
            63 + lookup.SIEVE_BITS,
            63 - lookup.SIEVE_BITS,
            2**63 - 1,
        ],
        "old",
    )
    updates = dict.fromkeys([-1, 63, 65], "new")
    for batch_id, rows in enumerate([initial, updates]):
        table.upsert(batch_id, create_local_df(spark, list(rows.items()), schema))
    assert rows_of(table.read()) == rows_of(
        create_local_df(spark, list((initial | updates).items()), schema)
    )
