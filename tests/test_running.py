"""Tests for the CLI and the Spark runtime helpers used by jobs."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.ml.feature import OneHotEncoderModel

from tests.comparing import rows_of
from tests.deliveries import day
from tillroll import cli
from tillroll.models.forecast import ForecastModel
from tillroll.models.specs import FULL_DEPTH, STORE_REVENUE
from tillroll.runtime import (
    SHARED_FOLDER_SETTING,
    materialize,
    resolve_output_folder,
    get_shared_folder,
    run_concurrently,
)


def test_cli_writes_and_prints_result(spark, chain, out, capsys):
    chain.sale(day(0), 2.5)
    cli.main(["daily_sales", "--data-dir", chain.write(), "--output-dir", out])
    assert rows_of(spark.read.parquet(f"{out}/daily_sales")) == [(day(0), 2.5, 1, 1)]
    assert "2024-01-01" in capsys.readouterr().out


def test_cli_forwards_job_specific_options(spark, chain, out):
    chain.sale(day(0))
    args = [
        "warehouse_incremental_load",
        "--data-dir",
        chain.write(),
        "--output-dir",
        out,
    ]
    cli.main([*args, "--today", "2024-03-31"])
    assert not Path(out).exists()
    cli.main([*args, "--today", "2024-04-01"])
    assert Path(out, "fact_sales_by_arrival", "batch=0").exists()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in cli.available_jobs() if f"`{job}`" not in readme] == []


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(shared_folder).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(shared_folder).glob("*/rdd-*")) - existing_checkpoints
    assert resolve_output_folder(spark).startswith(shared_folder)


def test_shared_folder_setting_is_required_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})


def test_cli_overrides_model_parameters(spark, chain, out):
    for offset in range(10):
        chain.sale(day(offset), float(offset))
    args = ["store_revenue_forecast", "--data-dir", chain.write(), "--output-dir", out]
    cli.main([*args, "--trees", "2", "--one-hot"])
    model = ForecastModel.load(spark, STORE_REVENUE, f"{out}/models")
    (forest,) = model.groves[0].open(spark).stages
    assert any(
        isinstance(stage, OneHotEncoderModel) for stage in model.preparation.stages
    )
    assert (forest.getNumTrees, forest.getMaxDepth()) == (2, FULL_DEPTH)
