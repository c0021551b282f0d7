"""Tests that jobs avoid redundant scans of the warehouse. Uploaded rows are synthetic test data."""

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, rows_of
from tests.deliveries import day
from tests.growth import capture_stages, build_uniform_delivery
from tillroll.jobs.marts import warehouse_marts
from tillroll.jobs.warehouse import uploads_to_warehouse
from tillroll.operators.lookup import RUN_BITS, SIEVE_BITS
from tillroll.runtime import get_shared_folder
from tillroll.sources.delivery import Delivery
from tillroll.warehouse import tables
from tillroll.warehouse.current import Warehouse

NUM_ORDERS = 3_000


@pytest.fixture(autouse=True)
def as_if_large(configured, monkeypatch):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(tables, "SIFTED_FROM_BYTES", 0)


def count_table_scans(spark, action) -> float:
    """Return the records read by an action, measured in full scans of the uniform dataset's lines or orders."""
    return (
        sum(stage.inputRecords() for stage in capture_stages(spark, action))
        / NUM_ORDERS
    )


def test_marts_share_single_fact_table_scan(spark, tmp_path, out):
    Warehouse(spark, out).load(
        Delivery(
            spark, build_uniform_delivery(tmp_path / "delivery", NUM_ORDERS).write()
        ).source_tables()
    )
    assert count_table_scans(spark, lambda: warehouse_marts(spark, out)) < 1.5


def test_new_lines_are_detected_once_and_joined_to_orders_in_one_scan(
    spark, tmp_path, out
):
    chain = build_uniform_delivery(tmp_path / "delivery", NUM_ORDERS)
    warehouse = Warehouse(spark, out)
    chain.line(NUM_ORDERS + 1)
    warehouse.load(Delivery(spark, chain.write()).source_tables())
    chain.sale(day(50))
    chain.line(1)
    chain.correction(2, 2, quantity=5)
    source = Delivery(spark, chain.write())

    # Orders: three source scans and two warehouse scans. Lines: two of each.
    assert count_table_scans(spark, lambda: warehouse.load(source.source_tables())) < 10
    assert (
        count_table_scans(spark, lambda: warehouse.correct(source.line_updates)) < 1.5
    )


def test_edge_case_lines_from_later_load_are_counted_in_applicable_marts(
    spark, chain, out
):
    late_order_id = 1 + SIEVE_BITS
    warehouse = Warehouse(spark, out)
    chain.sale(None, 1.0, store_id=None, order_channel=None)
    chain.line(late_order_id, unit_price=2.0)
    warehouse.load(Delivery(spark, chain.write()).source_tables())

    chain.order(day(0), order_id=late_order_id, order_channel="Unknown")
    chain.tables["order_items"].append(
        chain.line(late_order_id, unit_price=4.0, product_id=None)
    )
    chain.line(None, unit_price=8.0)
    chain.line(-5, unit_price=16.0)
    chain.line(-5, unit_price=32.0, product_id=None)
    chain.sale(day(0), None, quantity=None)
    for _ in range(2):
        warehouse.load(Delivery(spark, chain.write()).source_tables())

    assert rows_of(warehouse_marts(spark, out)) == [
        ("revenue_by_channel", "Counter", "all", 0.0, 0, 1, None),
        ("revenue_by_channel", "Unknown", "all", 7.0, 3, 2, None),
        ("store_month_revenue", "1", "2024-01", 6.0, 2, 2, None),
        ("top_products_by_revenue", "1", "all", 27.0, 4, None, 1),
    ]
    assert not list(Path(get_shared_folder(spark)).glob("*/candidates"))


@pytest.mark.parametrize(
    "ids, most_scans",
    [([2**RUN_BITS], 11), ([0, NUM_ORDERS + 1], 14.5)],
    ids=["rising", "scattered"],
)
def test_upload_lookups_do_not_shuffle_stored_history(
    spark, tmp_path, out, ids, most_scans
):
    chain = build_uniform_delivery(tmp_path / "delivery", NUM_ORDERS)
    for row_id in ids:
        chain.upload("order_items", f"{row_id},{row_id},1,2,3.00,6.00")
        chain.upload("orders", f"{row_id},{row_id},1,2024-01-03,Counter")
        chain.upload("customers", f"{row_id},Ann,Lee,,Brill,South,2024-01-01,Club")
    data_dir = chain.write()

    def load_and_verify() -> None:
        assert_matches_sql(
            uploads_to_warehouse(spark, data_dir, out), "uploads_to_warehouse", data_dir
        )

    stages = capture_stages(spark, load_and_verify)
    # The initial load shuffles orders five times and lines twice; upload validation shuffles the IDs of both.
    assert sum(stage.shuffleWriteRecords() for stage in stages) / NUM_ORDERS < 10
    assert sum(stage.inputRecords() for stage in stages) / NUM_ORDERS < most_scans


def test_incremental_load_with_edge_case_ids_matches_regular_load(
    spark, chain, tmp_path
):
    baseline, incremental = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("plain", "looked_up")
    )

    def load_both() -> None:
        source_tables = Delivery(spark, chain.write()).source_tables()
        baseline.load(source_tables)
        incremental.load(source_tables, increment=True)

    chain.sale(day(0), customer_id=-3)
    chain.line(2**63 - 1)
    load_both()
    chain.tables["customers"].clear()
    chain.tables["order_items"][0]["quantity"] = 9
    del chain.tables["order_items"][1]
    for row_id in (None, -3, 1 + SIEVE_BITS, 2**63 - 1, 2**63 - 1):
        chain.order(None, order_id=row_id)
        chain.line(row_id, order_item_id=row_id)
    load_both()

    actual_tables = incremental.tables()
    for name, expected_df in baseline.tables().items():
        assert rows_of(actual_tables[name]) == rows_of(expected_df)
