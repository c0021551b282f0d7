"""Tests that column profiling computes exact distinct counts with low per-task memory. All rows are synthetic."""

from datetime import date

import pytest

from tests.comparing import rows_of
from tests.growth import capture_stages, build_uniform_delivery
from tillroll import runtime
from tillroll.jobs.ingest import arrival_report
from tillroll.plans.quality import profile_columns
from tillroll.runtime import create_local_df, small_tasks
from tillroll.sources.csv_tables import write_csv_table
from tillroll.sources.delivery import Delivery

NUM_ORDERS = 4_000


def test_memory_per_value_does_not_grow_with_column_count(spark):
    def measure_peak_memory(num_columns: int) -> int:
        ids_df = spark.range(0, 400_000 // num_columns, numPartitions=1)
        profile_df = profile_columns(
            {"ids": ids_df.selectExpr([f"id AS id_{i}" for i in range(num_columns)])}
        )
        return max(
            stage.peakExecutionMemory()
            for stage in capture_stages(spark, profile_df.collect)
            if stage.inputRecords()
        )

    assert measure_peak_memory(20) < 1.25 * measure_peak_memory(2)


def test_counts_are_exact_for_nulls_duplicates_and_similar_values(spark):
    schema = "id bigint, place int, price double, rows string, day date"
    edge_case_rows = [
        (2**63 - 1, 1, 0.0, "a", date(1970, 1, 2)),
        (2**63 - 2, 1, -0.0, "A", date(1970, 1, 2)),
        *[(1, None, float("nan"), "a ", None)] * 2,
        (None, 0, 1.0, "", None),
        (None, None, None, None, None),
    ]
    tables = {
        "odd": create_local_df(spark, edge_case_rows, schema),
        "blank": create_local_df(spark, [(None,), (None,)], "id bigint"),
        "empty": create_local_df(spark, [], "id bigint, name string"),
    }
    assert rows_of(profile_columns(tables)) == [
        ("blank", "id", 2, 2, 0),
        ("empty", "id", 0, 0, 0),
        ("empty", "name", 0, 0, 0),
        ("odd", "day", 6, 4, 1),
        ("odd", "id", 6, 2, 3),
        ("odd", "place", 6, 3, 2),
        ("odd", "price", 6, 1, 3),
        ("odd", "rows", 6, 1, 4),
    ]


def test_arrival_report_splits_large_delivery_into_small_tasks(
    spark, tmp_path, out, configured, monkeypatch
):
    for name, df in (
        Delivery(
            spark, build_uniform_delivery(tmp_path / "delivery", NUM_ORDERS).write()
        )
        .source_tables()
        .items()
    ):
        write_csv_table(df, out, name)
    configured(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 250,
        }
    )
    monkeypatch.setattr(runtime, "TASK_FILE_BYTES", 8_000)
    monkeypatch.setattr(runtime, "TASK_SHUFFLE_BYTES", 2_000)
    stages = capture_stages(spark, lambda: arrival_report(spark, out))
    records_per_task = [
        max(stage.shuffleWriteRecords(), stage.shuffleReadRecords()) / stage.numTasks()
        for stage in stages
    ]
    assert 0 < max(records_per_task) < NUM_ORDERS / 4


def test_small_tasks_keeps_lower_limits_and_restores_config_on_failure(
    spark, configured
):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    configured({max_bytes_key: "1k", partitions_key: 2})
    with pytest.raises(OSError), small_tasks(spark, 5 * runtime.TASK_FILE_BYTES):
        assert (spark.conf.get(max_bytes_key), spark.conf.get(partitions_key)) == (
            "1024",
            "5",
        )
        raise OSError("stopped by the test")
    assert (spark.conf.get(max_bytes_key), spark.conf.get(partitions_key)) == (
        "1k",
        "2",
    )
