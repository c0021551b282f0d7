"""Streaming validation of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lookup import KeyFilter
from tillroll.plans.quality import OK, validate_lines
from tillroll.runtime import materialize
from tillroll.sources.schemas import SCHEMAS
from tillroll.streaming.base import StreamJob, deduplicate_new_rows
from tillroll.warehouse.tables import AppendTable


class LineValidation(StreamJob):
    """Routes each line, with all its columns and its validation result, to the accepted or quarantine table."""

    name = "line_validation"

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, products: DataFrame
    ):
        super().__init__(spark, folder)
        self.orders, self.products = orders, products
        schema = f"{SCHEMAS['order_items'].toDDL()}, verdict string"
        self.accepted = AppendTable(spark, self.folder, "accepted", schema, "order_id")
        self.quarantine = AppendTable(
            spark, self.folder, "quarantine", schema, "order_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        order_filter = KeyFilter(batch_df, "order_id")
        new_lines = deduplicate_new_rows(
            batch_df, self.read(batch_id, order_filter), "order_item_id"
        )
        validated_lines = materialize(
            validate_lines(new_lines, order_filter.narrow(self.orders), self.products)
        )
        self.accepted.append(batch_id, validated_lines.filter(F.col("verdict") == OK))
        self.quarantine.append(batch_id, validated_lines.filter(F.col("verdict") != OK))

    def read(
        self, before: int | None = None, near: KeyFilter | None = None
    ) -> DataFrame:
        return self.accepted.read(before, near).union(
            self.quarantine.read(before, near)
        )
