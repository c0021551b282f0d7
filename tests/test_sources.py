"""Tests for reading CSV files and uploads. The malformed files and records are synthetic."""

from pathlib import Path

import pytest

from tests.comparing import rows_of
from tests.deliveries import day
from tillroll.jobs import ingest, sales
from tillroll.sources.csv_tables import write_csv_table
from tillroll.sources.delivery import Delivery
from tillroll.sources.files import scratch_folder, write_text

ORDERS_HEADER = "order_id,customer_id,store_id,order_date,order_channel\n"
PRODUCTS_HEADER = "product_id,product_name,category,unit_price\n"


def export_delivery(spark, data_dir: str, folder: str) -> Delivery:
    for table, df in Delivery(spark, data_dir).source_tables().items():
        write_csv_table(df, folder, table)
    return Delivery(spark, folder)


def test_csv_round_trip_preserves_arbitrary_text(spark, chain, out):
    texts = [
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        " ",
        " outer ",
        "#hash",
        "\t",
        "Zoë 🍜",
    ]
    texts += [
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "\ufeffmark",
        "nul\0byte",
        "x" * 50_000,
    ]
    for customer_id, text in enumerate(texts, start=2**63 - len(texts)):
        chain.customer(customer_id, first_name=text, membership_type=text)
    data_dir = chain.write()
    assert rows_of(export_delivery(spark, data_dir, out).customers) == rows_of(
        Delivery(spark, data_dir).customers
    )


def test_arrival_report_counts_null_tokens_as_null(spark, chain, out):
    chain.customer(2, city="N/A", membership_type="")
    chain.customer(3, city="None")
    export_delivery(spark, chain.write(), out)
    report = {row[:2]: row[2:] for row in rows_of(ingest.arrival_report(spark, out))}
    assert len(report) == 29
    assert report["customers", "city"] == (3, 2, 1)
    assert report["customers", "membership_type"] == (3, 1, 1)
    assert report["order_items", "quantity"] == (0, 0, 0)


def test_jobs_read_plain_csv_files_with_columns_in_any_order(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "\ufefforder_date,order_id,customer_id,store_id,order_channel\r\n2024-01-01,1,NA,1,Counter\r\n"
    )
    (tmp_path / "order_items.csv").write_text(
        "order_item_id,order_id,product_id,quantity,unit_price,line_total\n1,1,1,2,1.0E7,NULL\n"
    )
    assert rows_of(sales.daily_sales(spark, str(tmp_path))) == [(day(0), 2e7, 2, 1)]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            f"{PRODUCTS_HEADER}1,Soup,Bowls,cheap\n",
            "products.unit_price is no double: cheap",
        ),
        (f"{PRODUCTS_HEADER}1,Soup,Bowls,2.5,extra\n", "MALFORMED"),
        ("product_id,product_name\n1,Soup\n", "lacks the columns category, unit_price"),
    ],
)
def test_csv_schema_mismatch_raises_error(spark, tmp_path, content, complaint):
    (tmp_path / "products.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        Delivery(spark, str(tmp_path)).products.collect()


@pytest.mark.parametrize(
    "record", ["2,1,1,3", "2,1,1,3,1.00", "3,1,1,1,1,250.00,1250.00"]
)
def test_wrong_field_count_fails_job_despite_column_pruning(spark, tmp_path, record):
    (tmp_path / "orders.csv").write_text(f"{ORDERS_HEADER}1,1,1,2024-01-01,Counter\n")
    header = "order_item_id,order_id,product_id,quantity,unit_price,line_total"
    (tmp_path / "order_items.csv").write_text(
        f"{header}\n1,1,1,1,1.00,1.00\n{record}\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        sales.daily_sales(spark, str(tmp_path)).collect()


def test_large_csv_is_split_across_partitions_alongside_multiline_csv(
    spark, tmp_path, configured
):
    configured({"spark.sql.files.maxPartitionBytes": "64k"})
    (tmp_path / "orders.csv").mkdir()
    records = "".join(
        f'{order_id},1,1,2024-01-01,"a ""b"""\n' for order_id in range(1, 20_000)
    )
    (tmp_path / "orders.csv/large.csv").write_text(ORDERS_HEADER + records)
    (tmp_path / "orders.csv/line breaks.csv").write_text(
        f'{ORDERS_HEADER}0,1,1,2024-01-01,"a\nb"\n'
    )
    orders_df = Delivery(spark, str(tmp_path)).orders.selectExpr(
        "order_channel", "spark_partition_id() AS task"
    )
    assert dict(rows_of(orders_df.groupBy("order_channel").count())) == {
        'a "b"': 19_999,
        "a\nb": 1,
    }
    assert orders_df.distinct().count() > 8


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stores.csv"):
        ingest.arrival_report(spark, str(tmp_path))


def test_uploaded_lines_are_accepted_or_quarantined_independently(spark, chain, out):
    chain.upload(
        "orders", "order_id,customer_id,store_id,order_date,order_channel", line_no=1
    )
    expected_rejections = {
        '1,2,3,2024-01-01,"unclosed': "malformed",
        '1,2,3,2024-01-01,"closed"early': "malformed",
        "1,2,3,2024-01-01": "malformed",
        "NULL,2,3,2024-01-01,Counter": "bad_value",
        "1,2.005E+10,3,2024-01-01,Counter": "bad_value",
        "1,2,3,2024-02-30,Counter": "bad_value",
    }
    long_text = '""' * 20_000
    for raw_line in [
        *expected_rejections,
        "",
        '"7",NA,,2024-01-01," a,""b"""',
        f'8,,,,"{long_text}"',
    ]:
        chain.upload("orders", raw_line)
    ingest.ingest_orders_csv(spark, chain.write(), out)
    assert rows_of(
        spark.read.parquet(f"{out}/accepted/store_orders").drop("line_id")
    ) == [
        (7, None, None, day(0), ' a,"b"'),
        (8, None, None, None, '"' * 20_000),
    ]
    quarantine_df = spark.read.parquet(f"{out}/quarantine/store_orders")
    assert quarantine_df.columns == [
        "line_id",
        "file_name",
        "line_no",
        "raw_line",
        "status",
    ]
    assert dict(rows_of(quarantine_df, "raw_line", "status")) == expected_rejections


def test_scratch_folder_is_deleted_on_failure_without_affecting_siblings(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark) as folder:
        write_text(spark, f"{folder}/inside")
        write_text(spark, f"{folder}-neighbour")
        raise ZeroDivisionError
    assert not Path(folder).exists()
    assert Path(f"{folder}-neighbour").exists()
