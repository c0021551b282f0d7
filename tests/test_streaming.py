"""Tests for streaming tables: failure recovery, late or duplicate rows, and newly arriving files."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, rows_of
from tests.deliveries import NOON, day, write_rows
from tests.stops import stopped_before_marker
from tillroll.jobs import sales, streams
from tillroll.operators import lookup
from tillroll.sources.delivery import Delivery
from tillroll.streaming.feeds import MIN_BATCHES, union_streams, read_feed
from tillroll.streaming.matching import UnmatchedLines
from tillroll.streaming.totals import DailySales
from tillroll.warehouse import tables


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_fact_sales, "fact"),
        (streams.stream_unmatched_lines, "seen_store_orders"),
        (streams.stream_daily_sales, "totals"),
        (streams.stream_store_latest_features, "features"),
        (streams.stream_category_30d_totals, "seen_order_items"),
        (streams.stream_customer_features, "totals"),
        (streams.stream_line_validation, "quarantine"),
        (streams.stream_dim_customer, "dim_customer_current"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, out, monkeypatch, job, table
):
    # Force the large-batch lookup path. The SQL comparison tests cover the small-batch path.
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
    with stopped_before_marker(table, after=1):
        job(spark, awkward_dir, out)
    assert_matches_sql(job(spark, awkward_dir, out), job.__name__, awkward_dir)
    assert len(list(Path(out).glob("*/progress/commits/[0-9]*"))) >= MIN_BATCHES


def test_late_line_updates_only_its_day_and_counts_order_once(
    spark, chain, tmp_path, out
):
    first_line = chain.sale(day(0), 1.0)
    other_day_line = chain.sale(day(1), 5.0)
    late_line = chain.line(
        first_line["order_id"], unit_price=2.0, recorded_at=NOON + timedelta(400)
    )
    feed_dir = tmp_path / "feed"
    write_rows(feed_dir / "a.parquet", "order_items", [first_line, other_day_line])
    job = DailySales(spark, out, Delivery(spark, chain.write()).orders)
    query = job.follow(
        read_feed(spark, str(feed_dir), "order_items"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "b.parquet", "order_items", [late_line, first_line])
        (tmp_path / "b.parquet").rename(feed_dir / "b.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.read()) == [(day(0), 3.0, 2, 1), (day(1), 5.0, 1, 1)]
    assert rows_of(job.totals.read_batch(1), "order_date") == [(day(0),)]


def test_alert_is_cleared_or_confirmed_when_order_arrives(spark, chain, tmp_path, out):
    def collect_alerts() -> dict:
        feeds = (
            read_feed(spark, str(tmp_path / table), table)
            for table in ("order_items", "store_orders")
        )
        return dict(
            rows_of(
                UnmatchedLines(spark, out).catch_up(union_streams(*feeds)),
                "order_id",
                "reason",
            )
        )

    lines = [chain.line(order_id) for order_id in (1, 2, 3)]
    write_rows(tmp_path / "order_items/a.parquet", "order_items", lines)
    write_rows(tmp_path / "store_orders/a.parquet", "store_orders", [])
    assert collect_alerts() == {
        1: "order_missing",
        2: "order_missing",
        3: "order_missing",
    }

    delays = (timedelta(minutes=60), timedelta(minutes=60, microseconds=1))
    orders = [chain.order(day(0), recorded_at=NOON + delay) for delay in delays]
    write_rows(tmp_path / "store_orders/b.parquet", "store_orders", orders)
    assert collect_alerts() == {2: "out_of_time", 3: "order_missing"}


def test_source_directory_is_streamed_in_place(spark, chain, tmp_path, out):
    for i in range(MIN_BATCHES):
        write_rows(
            tmp_path / f"order_items.parquet/{i}.parquet",
            "order_items",
            [chain.sale(day(0))],
        )
    write_rows(
        tmp_path / "store_orders.parquet", "store_orders", chain.tables["store_orders"]
    )
    streams.stream_daily_sales(spark, str(tmp_path), out)
    write_rows(
        tmp_path / "order_items.parquet/later.parquet",
        "order_items",
        [chain.line(order_id=1)],
    )
    assert rows_of(streams.stream_daily_sales(spark, str(tmp_path), out)) == [
        (day(0), 4.0, 4, 3)
    ]
    assert not Path(out, "landing").exists()


def test_interrupted_stream_finishes_pending_input_and_ingests_new_input(
    spark, chain, out
):
    chain.sale(day(0), 1.0)
    with stopped_before_marker("totals"):
        streams.stream_daily_sales(spark, chain.write(), out)
    chain.tables["order_items"] = [chain.sale(day(0), 2.0)]
    assert rows_of(streams.stream_daily_sales(spark, chain.write(), out)) == [
        (day(0), 3.0, 2, 2)
    ]


def test_interrupted_stream_resumes_with_new_files_and_different_source_layout(
    spark, chain, tmp_path, out
):
    lines = [chain.sale(day(i)) for i in range(4)]
    write_rows(
        tmp_path / "store_orders.parquet", "store_orders", chain.tables["store_orders"]
    )
    for i in (0, 1):
        write_rows(
            tmp_path / f"order_items.parquet/{i}.parquet", "order_items", [lines[i]]
        )
    with stopped_before_marker("totals", after=1):
        streams.stream_daily_sales(spark, str(tmp_path), out)
    write_rows(tmp_path / "order_items.parquet/2.parquet", "order_items", [lines[2]])
    for data_dir in (str(tmp_path), chain.write()):
        assert rows_of(streams.stream_daily_sales(spark, data_dir, out)) == rows_of(
            sales.daily_sales(spark, data_dir)
        )


def test_unmatched_line_is_buffered_until_its_order_arrives(
    spark, chain, tmp_path, out
):
    def run_daily_sales() -> list[tuple]:
        write_rows(
            tmp_path / "store_orders.parquet",
            "store_orders",
            chain.tables["store_orders"],
        )
        return rows_of(streams.stream_daily_sales(spark, str(tmp_path), out))

    lines = [chain.sale(day(0), 1.0), chain.line(order_id=2, unit_price=7.0)]
    write_rows(tmp_path / "order_items.parquet/only.parquet", "order_items", lines)
    assert run_daily_sales() == [(day(0), 1.0, 1, 1)]
    chain.order(day(1))
    with stopped_before_marker("waiting"):
        run_daily_sales()
    assert run_daily_sales() == [(day(0), 1.0, 1, 1), (day(1), 7.0, 1, 1)]


def test_files_read_per_batch_do_not_grow_with_history(spark, chain, out, monkeypatch):
    monkeypatch.setattr(tables, "MOST_LAYERS", 2)
    seen_lines = DailySales(spark, out, Delivery(spark, chain.write()).orders).lines
    files_read = []
    for batch_id in range(10):
        # Each batch contains one line for a recent order and one for the first order.
        chain.tables["order_items"] = [
            chain.line(order_id, order_item_id=2 * batch_id + offset)
            for offset, order_id in enumerate(
                [1, (1 + batch_id // 2) << lookup.RUN_BITS]
            )
        ]
        batch_df = Delivery(spark, chain.write()).lines.selectExpr(
            "*", "date(NULL) AS order_date"
        )
        key_filter = lookup.KeyFilter(batch_df, "order_id")
        files_read.append(len(seen_lines.read(batch_id, key_filter).inputFiles()))
        seen_lines.admit(batch_id, batch_df, key_filter)
    assert max(files_read) == max(files_read[:4])
    assert seen_lines.read().count() == 20
