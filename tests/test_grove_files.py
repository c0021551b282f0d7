"""Tests for random forest persistence and the contents of the saved files."""

from pathlib import Path
from threading import Barrier

import numpy as np
import pyarrow.parquet as pq
from pyspark.ml.util import JavaMLWriter

from tests.growth import capture_stages
from tillroll.models import forecast
from tillroll.models.forecast import ForecastModel
from tillroll.models.specs import BranchedForest, ForecastSpec


def test_saved_nodes_include_impurity_stats_but_no_parquet_min_max(spark, out):
    spec = ForecastSpec(
        "units", "quantity", BranchedForest(trees=1), amounts=("orders",), calendar=()
    )
    df = spark.range(200).selectExpr(
        "date_from_unix_date(id) AS order_date", "id AS orders", "id % 17 AS quantity"
    )
    ForecastModel.fit(spec, df).save(out)
    (parquet_file,) = map(
        pq.ParquetFile, Path(out).glob("units_model/groves/0/stages/*/data/*.parquet")
    )
    nodes = {node["id"]: node for node in parquet_file.read()["nodeData"].to_pylist()}
    internal_nodes = [node for node in nodes.values() if node["leftChild"] >= 0]
    assert len(internal_nodes) > 20
    for node in internal_nodes:
        left, right = (
            nodes[node[side]]["impurityStats"] for side in ("leftChild", "rightChild")
        )
        assert node["impurityStats"] == list(np.add(left, right))
        assert node["prediction"] == node["impurityStats"][1] / node["rawCount"]
    columns = parquet_file.metadata.row_group(0).to_dict()["columns"]
    assert not any(
        column["statistics"] and column["statistics"]["has_min_max"]
        for column in columns
    )


def test_save_does_not_write_one_spark_record_per_node(spark, out):
    spec = ForecastSpec(
        "units", "quantity", BranchedForest(trees=3), amounts=("orders",), calendar=()
    )
    df = spark.range(200).selectExpr(
        "date_from_unix_date(id) AS order_date", "id AS orders", "id % 17 AS quantity"
    )
    model = ForecastModel.fit(spec, df)
    assert (
        sum(
            stage.outputRecords()
            for stage in capture_stages(spark, lambda: model.save(out))
        )
        < 30
    )
    assert spark.read.parquet(f"{out}/units_model/groves/0/stages/*/data").count() > 100


def test_save_writes_forests_and_preprocessing_concurrently_and_overwrites(
    spark, out, monkeypatch
):
    spec = ForecastSpec(
        "units", "quantity", BranchedForest(trees=2), amounts=("orders",), calendar=()
    )
    df = spark.range(50).selectExpr(
        "date_from_unix_date(id) AS order_date", "id AS orders", "id % 17 AS quantity"
    )
    model = ForecastModel.fit(spec, df)
    barrier = Barrier(2, timeout=30)
    model.save(out)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    monkeypatch.setattr(JavaMLWriter, "save", with_barrier(JavaMLWriter.save))
    monkeypatch.setattr(forecast, "save_groves", with_barrier(forecast.save_groves))
    model.save(out)
    assert [path.name for path in Path(out).iterdir()] == ["units_model"]
    assert sorted(ForecastModel.load(spark, spec, out).predict(df).collect()) == sorted(
        model.predict(df).collect()
    )
