"""Tests for incremental loads, uploads and deliveries with dirty data. The uploaded lines are synthetic."""

import random

import pytest

from tests.comparing import assert_matches_sql, rows_of
from tests.deliveries import NOON, build_edge_case_delivery, day
from tests.stops import stopped_before_marker
from tillroll.jobs import marts, sales, streams, warehouse
from tillroll.sources.delivery import Delivery
from tillroll.warehouse.current import Warehouse
from tillroll.warehouse.load import FACT
from tillroll.warehouse.mart_refresh import StoreMonthMart


@pytest.fixture(scope="module")
def earlier_dir(tmp_path_factory) -> str:
    """Write an earlier edge-case delivery missing a random third of each table except stores and products."""
    delivery = build_edge_case_delivery(tmp_path_factory.mktemp("earlier"))
    rng = random.Random(1)
    for table in set(delivery.tables) - {"stores", "products"}:
        rng.seed(table)
        delivery.tables[table] = [
            row for row in delivery.tables[table] if rng.random() < 0.67
        ]
    for customer in delivery.tables["customers"][::2]:
        customer["city"] = "Before the move"
    return delivery.write()


@pytest.mark.parametrize(
    "job",
    [
        warehouse.warehouse_incremental_load,
        warehouse.fact_sales_merge,
        warehouse.dim_customer_upsert,
        streams.stream_customer_features,
    ],
)
def test_incremental_load_matches_full_load(spark, earlier_dir, awkward_dir, out, job):
    job(spark, earlier_dir, out)
    assert_matches_sql(job(spark, awkward_dir, out), job.__name__, awkward_dir)


def test_incremental_mart_refresh_matches_full_rebuild(
    spark, earlier_dir, awkward_dir, tmp_path
):
    def refresh_and_collect(name: str, *delivery_dirs: str) -> list[tuple]:
        for data_dir in delivery_dirs:
            warehouse.store_month_mart_refresh(spark, data_dir, f"{tmp_path}/{name}")
        source = Delivery(spark, awkward_dir)
        return rows_of(
            StoreMonthMart(
                spark, f"{tmp_path}/{name}", source.orders, source.stores
            ).read()
        )

    assert refresh_and_collect(
        "refreshed", earlier_dir, awkward_dir
    ) == refresh_and_collect("rebuilt", awkward_dir)


def test_failed_warehouse_load_is_not_visible_and_retry_matches_full_load(
    spark, earlier_dir, awkward_dir, out
):
    target = Warehouse(spark, out)
    target.load(Delivery(spark, earlier_dir).source_tables())
    with stopped_before_marker(FACT):
        target.load(Delivery(spark, awkward_dir).source_tables())
    assert_matches_sql(target.tables()["dim_customer"], "dim_customer", earlier_dir)

    target.load(Delivery(spark, awkward_dir).source_tables())
    tables = target.tables() | target.marts()
    keys = (
        "order_item_id",
        "order_id",
        "customer_key",
        "store_key",
        "product_key",
        "date_key",
    )
    tables[FACT] = tables[FACT].select(*keys, "quantity", "unit_price", "line_total")
    for name in tables.keys() - {"orders"}:
        assert_matches_sql(tables[name], name, awkward_dir)


def test_corrections_propagate_to_marts_and_persist_after_later_delivery(
    spark, chain, out
):
    voided = chain.sale(day(0), 1.0)
    corrected = chain.sale(day(0), 2.0, store_id=2)
    chain.correction(voided["order_item_id"], voided["order_id"], is_deleted=True)
    chain.correction(
        corrected["order_item_id"], corrected["order_id"], NOON, unit_price=5.0
    )
    warehouse.warehouse_update(spark, chain.write(), out)
    chain.store(2)
    chain.tables["order_item_updates"].clear()
    assert (FACT, 1, 1, 5.0) in rows_of(
        warehouse.warehouse_update(spark, chain.write(), out)
    )
    assert rows_of(Warehouse(spark, out).tables()[FACT], "store_key") == [(2,)]
    assert rows_of(marts.warehouse_marts(spark, out)) == [
        ("revenue_by_channel", "Counter", "all", 5.0, 1, 1, None),
        ("store_month_revenue", "2", "2024-01", 5.0, 1, 1, None),
        ("top_products_by_revenue", "1", "all", 5.0, 1, None, 1),
    ]


def test_uploads_resolve_foreign_keys_across_files_and_load_idempotently(
    spark, chain, out
):
    chain.sale(day(0), 1.0)
    for raw_line in (
        "50,60,1,2,3.00,6.00",
        "50,60,1,9,9.00,81.00",
        "1,60,1,1,1,1",
        "51,,1,1,0.50,0.50",
        "52,x",
    ):
        chain.upload("order_items", raw_line)
    chain.upload("orders", "60,70,1,2024-01-03,Counter")
    chain.upload("customers", "70,Ann,Lee,,Brill,South,2024-01-01,Club")
    with stopped_before_marker(FACT, after=1):
        warehouse.uploads_to_warehouse(spark, chain.write(), out)
    for _ in range(2):
        assert rows_of(
            warehouse.uploads_to_warehouse(spark, chain.write(), out).drop("file_name")
        ) == [
            ("customers", 1, 0, 0, 0.0, 0, 0),
            ("order_items", 2, 2, 1, 6.5, 1, 1),
            ("orders", 1, 0, 0, 0.0, 0, 0),
        ]
    tables = Warehouse(spark, out).tables()
    assert [tables[name].count() for name in (FACT, "dim_customer", "dim_date")] == [
        3,
        2,
        3,
    ]
    quarantine_df = spark.read.parquet(f"{out}/quarantine/order_items")
    assert rows_of(quarantine_df, "line_id", "status") == [
        (2, "duplicate"),
        (3, "duplicate"),
        (5, "malformed"),
    ]
