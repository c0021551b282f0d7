"""Tests for warehouse tables: idempotent reruns, failure recovery and incremental loads."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, rows_of, select
from tests.deliveries import NOON, day
from tests.stops import stopped_before_marker
from tillroll.jobs import warehouse
from tillroll.operators.lookup import RUN_BITS
from tillroll.runtime import create_local_df
from tillroll.sources.delivery import Delivery
from tillroll.warehouse import load, tables
from tillroll.warehouse.incremental import IncrementalFact
from tillroll.warehouse.keys import SurrogateKeyMap
from tillroll.warehouse.mart_refresh import StoreMonthMart
from tillroll.warehouse.merges import CustomerDimension
from tillroll.warehouse.tables import UpsertTable


def test_upserts_replace_rows_across_compactions_and_replays_are_skipped(
    spark, out, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_LAYERS", 3)
    monkeypatch.setattr(tables, "_MARKERS_PER_FOLDER", 2)
    schema = "key bigint, value string"
    table = UpsertTable(spark, out, "notes", schema, ["key"])
    batches = [{1: "a", 2: "a"}, {2: "b", 3: "b"}, {3: None}, {4: "d"}, {1: "e"}]
    for batch_id, rows in [*enumerate(batches), (4, {1: "replayed"})]:
        table.upsert(batch_id, create_local_df(spark, list(rows.items()), schema))
    assert dict(rows_of(table.read())) == {1: "e", 2: "b", 3: None, 4: "d"}
    assert dict(rows_of(table.read(before=3))) == {1: "a", 2: "b", 3: None}
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "before=3",
        "batch=3",
        "batch=4",
    }


def test_only_changed_buckets_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MOST_LAYERS", 2)
    schema = "key bigint, value bigint"
    updated_key = 5 << RUN_BITS
    table = UpsertTable(spark, out, "notes", schema, ["key"], bucket_by="key")
    for batch_id, keys in enumerate([[1, updated_key], [updated_key], [updated_key]]):
        table.upsert(
            batch_id, create_local_df(spark, [(key, batch_id) for key in keys], schema)
        )
    assert dict(rows_of(table.read())) == {1: 0, updated_key: 2}
    assert [path.name for path in Path(out).glob("notes/before=*/bucket=*")] == [
        "bucket=5"
    ]


def test_reload_overwrites_all_tables_and_updates_catalog(
    spark, chain, awkward_dir, out
):
    warehouse.warehouse_load(spark, awkward_dir, out, database="sales")
    assert_matches_sql(
        spark.table("sales.fact_sales").drop("month_key"), "fact_sales", awkward_dir
    )
    chain.sale(day(400), 2.5, quantity=2)
    assert rows_of(
        warehouse.warehouse_load(spark, chain.write(), out, database="sales")
    ) == [
        ("dim_customer", 1, None, None),
        ("dim_date", 1, None, None),
        ("dim_product", 1, None, None),
        ("dim_store", 1, None, None),
        ("fact_sales", 1, 2, 5.0),
    ]
    joined_df = spark.sql(
        "SELECT * FROM sales.fact_sales LEFT JOIN sales.dim_date ON date_key = date_id"
    )
    assert rows_of(joined_df, "month_key", "calendar_date", "line_total") == [
        (202502, day(400), 5.0)
    ]


def test_load_fails_on_orphaned_foreign_key(spark, chain, out, monkeypatch):
    chain.sale(day(0))
    monkeypatch.setattr(load.star, "dim_store", lambda stores: stores.limit(0))
    with pytest.raises(load.BrokenReferenceError, match="store_key in 1 rows"):
        warehouse.warehouse_load(spark, chain.write(), out)


def test_surrogate_keys_are_unique_and_stable(spark, awkward_dir, out):
    with stopped_before_marker("dimension_keys", after=1):
        warehouse.dimension_surrogate_keys(spark, awkward_dir, out)
    first_load = rows_of(SurrogateKeyMap(spark, out).read())
    keys = rows_of(warehouse.dimension_surrogate_keys(spark, awkward_dir, out))
    expected_members = select(
        awkward_dir,
        """
        SELECT 'customer' AS dimension, customer_id AS natural_id, min(load_no) AS load_no FROM (
            SELECT customer_id, 1 AS load_no FROM customers
            UNION ALL SELECT customer_id, 2 FROM customer_updates WHERE NOT is_deleted
        ) GROUP BY ALL
        UNION ALL SELECT 'store', store_id, 1 FROM stores
        UNION ALL SELECT 'product', product_id, 1 FROM products
        ORDER BY ALL
        """,
    )
    assert [row[:3] for row in keys] == list(
        expected_members.itertuples(index=False, name=None)
    )
    assert sorted(row[3] for row in keys) == list(range(1, len(keys) + 1))
    assert [row for row in keys if row[2] == 1] == first_load
    assert rows_of(warehouse.dimension_surrogate_keys(spark, awkward_dir, out)) == keys


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (warehouse.fact_sales_merge, "fact_sales_corrected"),
        (warehouse.dim_customer_upsert, "dim_customer_current"),
        (warehouse.warehouse_incremental_load, "fact_sales_by_arrival"),
    ],
)
def test_interrupted_load_resumes_and_rerun_is_idempotent(
    spark, awkward_dir, out, job, table
):
    with stopped_before_marker(table, after=1):
        job(spark, awkward_dir, out)
    for _ in range(2):
        assert_matches_sql(job(spark, awkward_dir, out), job.__name__, awkward_dir)


def test_uncommitted_upsert_is_not_visible(spark, awkward_dir, out):
    with stopped_before_marker("dim_customer_current", after=1):
        warehouse.dim_customer_upsert(spark, awkward_dir, out)
    stored_df = (
        CustomerDimension(spark, out).read().drop("changed_at", "last_update_id")
    )
    assert_matches_sql(stored_df, "dim_customer", awkward_dir)


def test_stale_update_does_not_restore_deleted_customer(spark, chain, out):
    chain.customer_update(1, NOON, is_deleted=True)
    warehouse.dim_customer_upsert(spark, chain.write(), out)
    chain.tables["customer_updates"] = [chain.customer_update(1, NOON - timedelta(1))]
    assert warehouse.dim_customer_upsert(spark, chain.write(), out).isEmpty()


def test_incremental_load_buffers_unmatched_lines_and_defers_current_quarter(
    spark, chain, out
):
    april = datetime(2024, 4, 2)
    chain.sale(day(0), 1.0)
    chain.line(order_id=2, unit_price=2.0)
    chain.line(order_id=1, unit_price=4.0, recorded_at=april)
    first_run_df = warehouse.warehouse_incremental_load(
        spark, chain.write(), out, today=april.date()
    )
    assert rows_of(first_run_df) == [(day(0), day(0), 1, 1.0)]
    assert rows_of(IncrementalFact(spark, out).waiting(), "order_id") == [(2,)]

    chain.order(day(5), recorded_at=april + timedelta(30))
    second_run_df = warehouse.warehouse_incremental_load(
        spark, chain.write(), out, today=date(2024, 7, 1)
    )
    assert rows_of(second_run_df) == [
        (day(0), day(0), 1, 1.0),
        (date(2024, 4, 1), day(0), 2, 6.0),
    ]
    assert IncrementalFact(spark, out).waiting().isEmpty()


def test_incremental_mart_refresh_after_interruption_matches_full_rebuild(
    spark, awkward_dir, out
):
    source = Delivery(spark, awkward_dir)
    mart = StoreMonthMart(spark, out, source.orders, source.stores)
    mart.load(source.lines)
    with stopped_before_marker("store_month_cells"):
        mart.refresh(source.line_updates.filter(F.col("update_id") % 2 == 0))
    mart.refresh(source.line_updates.filter(F.col("update_id") % 2 == 1))
    assert mart.refresh(source.line_updates).isEmpty()
    expected = select(
        awkward_dir,
        """
        SELECT store_id, date_trunc('month', order_date)::DATE, coalesce(sum(amount), 0)::DOUBLE, count(*)
        FROM corrected_lines JOIN unique_orders USING (order_id) SEMI JOIN stores USING (store_id)
        WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
    )
    assert rows_of(mart.read()) == list(expected.itertuples(index=False, name=None))
