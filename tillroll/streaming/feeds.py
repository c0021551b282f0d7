"""Streaming file sources for the order system's tables."""

import hashlib
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime import create_local_df
from tillroll.sources import files
from tillroll.sources.delivery import Delivery
from tillroll.sources.schemas import SCHEMAS

MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_FILE = 5_000_000
MIN_BATCHES = 3
UNLIMITED_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream a table from the Parquet files that arrive in a folder, by default regardless of their age.

    Spark tracks each file name for ``max_file_age``. If modification times reflect arrival, a value such as
    "30d" bounds that state, but files that are older than the newest by more than this are skipped.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=max_file_age
    ).parquet(folder)


def replay(source: Delivery, table: str, folder: str) -> DataFrame:
    """Replay a source table as a stream to backfill a streaming table.

    The data is split into several micro-batches, so an interruption loses only part of the work. If the first
    delivery is a folder of Parquet files, that folder is watched in place for the lifetime of the stream.
    Any other delivery is first staged as Parquet files under ``folder``.
    """
    spark = source.spark
    df = source.read(table)
    path = files.qualify_path(source.spark, source.path_of(table))
    landing_folder = _landing_path(folder, table)
    watched_folder = _resolve_watched_folder(spark, path, f"{folder}/followed/{table}")
    num_files = len(
        (
            df
            if path == watched_folder
            else _write_to_landing(df, path, landing_folder)
        ).inputFiles()
    )
    files_per_batch = (
        min(math.ceil(num_files / MIN_BATCHES), MAX_FILES_PER_BATCH)
        if num_files > MIN_BATCHES + 1
        else 1
    )
    landing_stream = read_feed(spark, f"{landing_folder}/*", table, files_per_batch)
    if not watched_folder:
        return landing_stream
    # If the folder has been deleted, use a glob, which matches no files instead of failing.
    watched_path = (
        watched_folder
        if files.is_folder(spark, watched_folder)
        else f"{watched_folder}/*"
    )
    return landing_stream.union(read_feed(spark, watched_path, table, files_per_batch))


def write_empty_trigger_file(spark: SparkSession, table: str, folder: str) -> None:
    """Write an empty landing file so that the next ``replay`` triggers a batch even without new data."""
    create_local_df(spark, [], SCHEMAS[table].toDDL()).write.parquet(
        f"{_landing_path(folder, table)}/{uuid.uuid4().hex}"
    )


def union_streams(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Union both streams so that one query processes them together. Only lines have an ``order_item_id``."""
    return lines.unionByName(orders, allowMissingColumns=True)


def split_lines_and_orders(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from ``union_streams`` into lines and orders."""
    is_line = F.col("order_item_id").isNotNull()
    return batch_df.filter(is_line), batch_df.filter(~is_line)


def _landing_path(folder: str, table: str) -> str:
    return f"{folder}/landing/{table}"


def _resolve_watched_folder(spark: SparkSession, path: str, state_path: str) -> str:
    """Return the folder to watch in place, or an empty string. The first delivery's format fixes the choice."""
    if not files.exists(spark, state_path):
        files.write_text(
            spark,
            state_path,
            path if path.endswith(".parquet") and files.is_folder(spark, path) else "",
        )
    return files.read_text(spark, state_path)


def _write_to_landing(
    df: DataFrame, source_path: str, landing_folder: str
) -> DataFrame:
    """Stage rows as several files, only once per delivery, so that a restarted stream sees the same files."""
    spark, row_count = df.sparkSession, df.count()
    fingerprint = (
        f"{source_path} {files.get_modification_time(spark, source_path)} {row_count}"
    )
    path = f"{landing_folder}/{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    if not files.exists(spark, f"{path}/_landed"):
        rows_per_file = min(math.ceil(row_count / MIN_BATCHES), MAX_ROWS_PER_FILE)
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            path
        )
        files.write_text(spark, f"{path}/_landed")
    return spark.read.schema(df.schema).parquet(path)
