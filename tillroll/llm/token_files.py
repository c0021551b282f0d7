"""Store token ids as ``vbyte``-encoded frequency ranks, so the 256 most frequent ids take one byte each.

A token folder contains three datasets. Parquet is only a container, so that Spark commits each file atomically
on any file system and can look up a document by key.

- ``ranks``: the ``id`` and ``count`` for each ``rank``, starting with the most frequent token.
- ``shards``: one row per document in key order, with its ``shard``, the ``position`` of its first token in
  that shard, ``n_tokens``, and the ``control`` and ``data`` bytes of its encoded ranks.
- ``manifest``: the global token offset (``tokens_before``) of each ``shard``. It is written last.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm import vbyte
from tillroll.llm.batches import to_list_array, lengths_to_offsets, slices_by_size
from tillroll.sources.files import scratch_folder

# Limits the size of the rank lookup table, which is broadcast to every task.
MAX_VOCAB_SIZE = 2**22

_ENCODED_SCHEMA = (
    StructType().add("n_tokens", "long").add("control", "binary").add("data", "binary")
)
_TOKENS_PER_BATCH = 2**17
_ROW_GROUP_BYTES = 8 * 2**20


def write_token_files(
    tokens: DataFrame, folder: str, key: str = "doc_id", ids: str = "ids"
) -> None:
    """Write each row's key and token ids to ``folder``, which must not already contain token files.

    The input is computed once and shuffled once, after encoding. Null keys sort last, ties on key are broken
    by content, and ties on token frequency by id. A null array is treated as empty.
    """
    spark = tokens.sparkSession
    df = tokens.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    with scratch_folder(spark) as staging_dir:
        _write(
            _encode_rows(df).withColumn("arrival", F.monotonically_increasing_id()),
            f"{staging_dir}/ids",
            "zstd",
        )
        staged = spark.read.parquet(f"{staging_dir}/ids")
        _rank_ids_by_frequency(staged).write.parquet(f"{folder}/ranks")
        ranked = _reencode_by_rank(staged, _read_ids_by_rank(spark, folder))
        sort_keys = F.asc_nulls_last("key"), F.xxhash64("control", "data"), "arrival"
        sorted_df = (
            ranked.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("arrival")
        )
        _write(
            _with_offsets_and_shards(sorted_df).withColumnRenamed("key", key),
            f"{folder}/shards",
            "none",
        )
    shard_sizes = (
        spark.read.parquet(f"{folder}/shards")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_offset.alias("tokens_before")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's key, global token offset (``start``), ``n_tokens`` and ``ids``."""
    ids_by_rank = spark.sparkContext.broadcast(_read_ids_by_rank(spark, folder))

    @F.arrow_udf("array<int>")
    def decode_ids(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for _, ranks, lengths in _decode_batches(
            pa.record_batch(list(columns), _ENCODED_SCHEMA.names) for columns in batches
        ):
            yield to_list_array(
                ids_by_rank.value.take(ranks), lengths_to_offsets(lengths)
            )

    shards = spark.read.parquet(f"{folder}/shards")
    # The manifest is small enough to broadcast: one row per shuffle partition of the writer.
    with_offsets = shards.join(
        F.broadcast(spark.read.parquet(f"{folder}/manifest")), "shard"
    )
    start = (F.col("tokens_before") + F.col("position")).alias("start")
    return with_offsets.select(
        shards.columns[0],
        start,
        "n_tokens",
        decode_ids(*_ENCODED_SCHEMA.names).alias("ids"),
    )


def ids_checksum(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an id array serialised as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            values = id_lists.values.to_numpy().astype("<u4")
            bounds = pairwise(id_lists.offsets.to_pylist())
            yield pa.array(
                [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
            )

    return checksum(ids)


def _write(df: DataFrame, path: str, compression: str) -> None:
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    df.write.options(**options).parquet(path, compression=compression)


def _decode_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of encoded rows, each with its flattened decoded values and per-row lengths."""
    for batch in batches:
        lengths = batch["n_tokens"].to_numpy()
        for rows in slices_by_size(lengths, _TOKENS_PER_BATCH):
            yield batch[rows], vbyte.decode(
                batch["control"][rows], batch["data"][rows], lengths[rows]
            ), lengths[rows]


def _encode_rows(df: DataFrame) -> DataFrame:
    """Encode each row's ids with the same UDF type as ``TextEncoder.ids``, so Spark chains both in one worker."""

    @F.arrow_udf(_ENCODED_SCHEMA)
    def encode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = (
                pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
            )
            for rows in slices_by_size(lengths, _TOKENS_PER_BATCH):
                ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
                if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < MAX_VOCAB_SIZE:
                    raise ValueError(
                        f"Token ids must be from 0 to {MAX_VOCAB_SIZE - 1}."
                    )
                yield pa.StructArray.from_arrays(
                    [lengths[rows], *vbyte.encode(ids, lengths[rows])],
                    _ENCODED_SCHEMA.names,
                )

    return df.select("key", encode_ids("ids").alias("coded")).select("key", "coded.*")


def _rank_ids_by_frequency(encoded: DataFrame) -> DataFrame:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, ids, _ in _decode_batches(batches):
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [seen_ids.astype(np.int32), counts[seen_ids]], ["id", "count"]
        )

    partial_counts = encoded.select(*_ENCODED_SCHEMA.names).mapInArrow(
        count_ids, "id int, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count"))
    return totals.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("count"), "id")) - 1
    )


def _read_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    return (
        spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")["id"].to_numpy()
    )


def _reencode_by_rank(encoded: DataFrame, ids_by_rank: np.ndarray) -> DataFrame:
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(ranks_by_id)

    def reencode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, lengths in _decode_batches(batches):
            columns = dict(zip(batch.column_names, batch.columns, strict=True))
            columns["control"], columns["data"] = vbyte.encode(
                broadcast_ranks.value.take(ids), lengths
            )
            yield pa.record_batch(columns)

    return encoded.mapInArrow(reencode, encoded.schema)


def _with_offsets_and_shards(sorted_df: DataFrame) -> DataFrame:
    def add_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            positions = offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
            offset = positions[-1]
            yield batch.append_column("position", pa.array(positions[:-1]))

    with_positions = sorted_df.mapInArrow(
        add_positions, StructType([*sorted_df.schema]).add("position", "long")
    )
    return with_positions.withColumn("shard", F.spark_partition_id())
