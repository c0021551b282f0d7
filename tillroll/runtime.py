"""Spark session utilities for shared storage, checkpointing and concurrent execution."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum number of rows to broadcast: a few megabytes for narrow rows.
BROADCAST_ROWS = 100_000

# Even a short value takes 100+ bytes in a hash table, so these limits cap task memory at a few hundred megabytes.
TASK_FILE_BYTES = 32 * 2**20
TASK_SHUFFLE_BYTES = 8 * 2**20

Name = TypeVar("Name")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, requested: str | None = None) -> str:
    """Return the requested output folder, defaulting to a unique path under the shared folder."""
    return (
        str(requested)
        if requested
        else f"{get_shared_folder(spark)}/tillroll-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so the result survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for a join, adding a broadcast hint if it is within ``BROADCAST_ROWS``."""
    materialized_df = materialize(frame)
    return (
        materialized_df.hint("broadcast")
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily cap the session's partition sizes so each task can hold all of its input values in memory.

    The shuffle partition count scales with the input size. Settings that already give smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_limits = {
        "spark.sql.files.maxPartitionBytes": TASK_FILE_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SHUFFLE_BYTES,
    }
    partitions_key = "spark.sql.shuffle.partitions"
    saved_conf = {key: spark.conf.get(key) for key in (*size_limits, partitions_key)}
    try:
        for key, limit in size_limits.items():
            spark.conf.set(key, min(parse_bytes(saved_conf[key]), limit))
        spark.conf.set(
            partitions_key,
            max(
                int(saved_conf[partitions_key]),
                math.ceil(input_bytes / TASK_FILE_BYTES),
            ),
        )
        yield
    finally:
        for key, value in saved_conf.items():
            spark.conf.set(key, value)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[Name, Callable[[], Result]],
    most_at_once: int | None = None,
) -> dict[Name, Result]:
    """Run independent steps concurrently, so that one step's short stages do not leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(most_at_once or len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
