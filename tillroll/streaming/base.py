"""Query execution and deduplication shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.lookup import KeyFilter
from tillroll.sources.schemas import SCHEMAS, get_primary_key
from tillroll.warehouse.tables import AppendTable


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and checkpoints are stored under ``<folder>/<name>``."""

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/{self.name}"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. May be called again for a batch that was interrupted."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def follow(self, stream: DataFrame, every: str = "5 minutes") -> StreamingQuery:
        """Process a stream on a processing-time trigger until the returned query is stopped."""
        return self._start(stream, processingTime=every)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the result."""
        self._start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(self.process).trigger(**trigger).start()


def deduplicate_new_rows(
    batch_df: DataFrame, seen_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate a batch by key and drop keys already seen. Duplicates are combined map-side, before the shuffle."""
    return batch_df.dropDuplicates([key]).join(seen_df, key, "left_anti")


class DeduplicationState(AppendTable):
    """State table with selected columns of each distinct line or order, stored under the batch that first saw it.

    Rows are bucketed and looked up by ``order_id``, which is the same for all duplicates of a row.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: str, columns: tuple[str, ...]
    ):
        self.key = get_primary_key(table)
        fields = {
            field.name: field
            for name in ("store_orders", "order_items")
            for field in SCHEMAS[name]
        }
        schema = StructType([fields[name] for name in (self.key, *columns)])
        super().__init__(spark, folder, f"seen_{table}", schema, "order_id")

    def admit(
        self, batch_id: int, batch_df: DataFrame, order_filter: KeyFilter
    ) -> DataFrame:
        """Append and return the batch's previously unseen rows. ``order_filter`` must cover the batch's order IDs."""
        return self.append(
            batch_id,
            deduplicate_new_rows(
                batch_df.select(self.schema.names),
                self.read(batch_id, order_filter),
                self.key,
            ),
        )
