"""Streaming updates to the customer dimension."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.streaming.base import StreamJob
from tillroll.warehouse.merges import CustomerDimension


class CustomerChanges(StreamJob):
    """Merges changes into the customer dimension. Only newer changes are applied, so replays are idempotent."""

    name = "customer_changes"

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self.dimension = CustomerDimension(spark, self.folder)
        self.dimension.load(customers)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.dimension.merge(batch_df)

    def read(self) -> DataFrame:
        return self.dimension.read()
