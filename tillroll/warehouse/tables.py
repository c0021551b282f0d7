"""Parquet tables with atomic batch commits.

Each batch writes its own directory, then a manifest of the directories that now make up the table, and finally
a commit marker. Readers see only committed batches, so an interrupted write has no effect, and replaying a
committed batch is a no-op. A table supports one writer at a time. Directories that no recent manifest
references may be expired.

Rows are bucketed by an ID column. A batch adds a layer of files to each bucket it writes to, and compacts any
of those buckets that have too many layers. The data a batch reads and rewrites therefore depends on the
buckets it touches, not on the number of earlier batches.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.lookup import KeyFilter, bucket_id, split_by_key_bitmap
from tillroll.operators.ordering import latest_per_key
from tillroll.runtime import create_local_df
from tillroll.sources import files

MOST_LAYERS = 16
# Below this size, shuffling a table is faster than pre-filtering it with a key bitmap.
SIFTED_FROM_BYTES = 8 * 2**20

_MARKERS_PER_FOLDER = 256


class _StoredTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = f"{folder}/{name}"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.bucket_by = bucket_by

    def next_batch(self) -> int:
        return self._last_batch() + 1

    def is_finished(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._marker(batch_id))

    def note(self) -> dict:
        """Return the metadata that the writer committed with the latest batch."""
        return self._manifest()["note"]

    def read(
        self, before: int | None = None, near: KeyFilter | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``, optionally pruned by a key filter."""
        buckets = self._manifest(before)["buckets"]
        if near and near.key == self.bucket_by:
            buckets = {
                bucket: layers
                for bucket, layers in buckets.items()
                if int(bucket) in near.buckets
            }
        return self._combined(list(buckets.values()), near).select(self.schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a committed batch."""
        return self._scan([f"batch={batch_id}"]).select(self.schema.names)

    @abstractmethod
    def _combined(
        self, buckets: list[list[str]], near: KeyFilter | None = None
    ) -> DataFrame:
        """Return the combined rows of the given buckets, each a list of layers from oldest to newest."""

    def _commit(
        self,
        batch_id: int,
        df: DataFrame,
        afresh: bool = False,
        note: dict | None = None,
    ) -> None:
        buckets = {} if afresh else self._manifest(before=batch_id)["buckets"]
        batch_df = df.select(
            *self.schema.names, F.lit(batch_id).cast("long").alias("written_in")
        )
        new_layers = self._write(batch_df, f"batch={batch_id}")
        if to_compact := [
            buckets[bucket]
            for bucket in new_layers
            if len(buckets.get(bucket, ())) >= MOST_LAYERS
        ]:
            compacted_layers = self._write(
                self._combined(to_compact), f"before={batch_id}", gathered=True
            )
            buckets |= {bucket: [layer] for bucket, layer in compacted_layers.items()}
        for bucket, layer in new_layers.items():
            buckets.setdefault(bucket, []).append(layer)
        manifest = json.dumps({"buckets": buckets, "note": note or {}})
        files.write_text(
            self.spark, f"{self.path}/batch={batch_id}/_manifest.json", manifest
        )
        files.write_text(self.spark, self._marker(batch_id))

    def _write(
        self, df: DataFrame, name: str, gathered: bool = False
    ) -> dict[str, str]:
        """Write one layer per non-empty bucket. Sorting by ID lets lookups skip most Parquet pages in each file."""
        bucket_expr, sort_columns = (
            (bucket_id(self.bucket_by), [self.bucket_by])
            if self.bucket_by
            else (F.lit(0), [])
        )
        df = df.withColumn("bucket", bucket_expr)
        sorted_df = (
            df.hint("rebalance", "bucket") if gathered else df
        ).sortWithinPartitions("bucket", *sort_columns)
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("bucket").parquet(f"{self.path}/{name}", compression="zstd")
        partition_dirs = (
            entry
            for entry in files.list_names(self.spark, f"{self.path}/{name}")
            if "=" in entry
        )
        return {
            folder.removeprefix("bucket="): f"{name}/{folder}"
            for folder in partition_dirs
        }

    def _scan(self, layers: Sequence[str], near: KeyFilter | None = None) -> DataFrame:
        schema = StructType([*self.schema, StructField("written_in", LongType())])
        if not layers:
            return create_local_df(self.spark, [], schema.toDDL())
        df = self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{layer}" for layer in layers]
        )
        return near.narrow(df) if near else df

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_finished/{batch_id // _MARKERS_PER_FOLDER}/{batch_id}"

    def _last_batch(self, before: int | None = None) -> int:
        for marker_dir in sorted(
            map(int, files.list_names(self.spark, f"{self.path}/_finished")),
            reverse=True,
        ):
            batch_ids = map(
                int, files.list_names(self.spark, f"{self.path}/_finished/{marker_dir}")
            )
            if earlier_ids := [
                batch_id
                for batch_id in batch_ids
                if before is None or batch_id < before
            ]:
                return max(earlier_ids)
        return -1

    def _manifest(self, before: int | None = None) -> dict:
        if (batch_id := self._last_batch(before)) < 0:
            return {"buckets": {}, "note": {}}
        return json.loads(
            files.read_text(self.spark, f"{self.path}/batch={batch_id}/_manifest.json")
        )


class AppendTable(_StoredTable):
    """A table to which each batch appends rows."""

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        afresh: bool = False,
        note: dict | None = None,
    ) -> DataFrame:
        """Commit a batch and return its stored rows. If ``afresh`` is set, the batch overwrites the table."""
        if not self.is_finished(batch_id):
            self._commit(batch_id, df, afresh, note)
        return self.read_batch(batch_id)

    def _combined(
        self, buckets: list[list[str]], near: KeyFilter | None = None
    ) -> DataFrame:
        return self._scan([layer for layers in buckets for layer in layers], near)


class UpsertTable(_StoredTable):
    """A merge-on-read table with one row per key, where rows from later batches replace earlier ones.

    A batch writes only the changed rows, and readers merge them with the base (oldest) layer of their bucket.
    For large tables, readers shuffle only the rows that a change may replace.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, folder, name, schema, bucket_by)
        self.keys = list(keys)

    def upsert(self, batch_id: int, df: DataFrame, redo: bool = False) -> None:
        """Insert or replace rows. ``df`` must have one row per key.

        ``redo`` rewrites the latest batch, for tables whose readers rely on another table's commit markers.
        """
        if redo or not self.is_finished(batch_id):
            self._commit(batch_id, df)

    def _combined(
        self, buckets: list[list[str]], near: KeyFilter | None = None
    ) -> DataFrame:
        base_layers = [layers[0] for layers in buckets]
        df = self._scan(base_layers, near)
        if (max_depth := max(map(len, buckets), default=0)) > 1:
            changes = self._scan(
                [layer for layers in buckets for layer in layers[1:]], near
            )
            latest_df = (
                latest_per_key(changes, self.keys, ["written_in"])
                if max_depth > 2
                else changes
            )
            if not near and self._is_worth_sifting(base_layers):
                df, unchanged_df = split_by_key_bitmap(df, changes, self.bucket_by)
                latest_df = unchanged_df.unionByName(latest_df)
            df = df.join(changes, self.keys, "left_anti").unionByName(latest_df)
        return df

    def _is_worth_sifting(self, layers: Sequence[str]) -> bool:
        sizes = (files.size(self.spark, f"{self.path}/{layer}") for layer in layers)
        return self.bucket_by in self.keys and any(
            total_size >= SIFTED_FROM_BYTES for total_size in accumulate(sizes)
        )
