"""Read an order system export: a folder with one Parquet or CSV dataset per table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files
from tillroll.sources.csv_tables import read_csv_table
from tillroll.sources.schemas import SCHEMAS, SOURCE_TABLES, TABLE_ALIASES


class Delivery:
    """Reader for the source tables in a folder. Applies the declared schemas but does not deduplicate.

    Table paths are resolved lazily, so only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def has(self, table: str) -> bool:
        return any(
            files.exists(self.spark, f"{self.folder}/{name}")
            for name in _candidate_file_names(table)
        )

    def path_of(self, table: str) -> str:
        """Return the path to a table, preferring Parquet over CSV."""
        for name in _candidate_file_names(table):
            if files.exists(self.spark, f"{self.folder}/{name}"):
                return f"{self.folder}/{name}"
        raise FileNotFoundError(
            f"{self.folder} holds none of {', '.join(_candidate_file_names(table))}."
        )

    def read(self, table: str) -> DataFrame:
        path = self.path_of(table)
        if path.endswith(".csv"):
            return read_csv_table(self.spark, path, table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def source_tables(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in SOURCE_TABLES}

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("store_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.read("order_items")

    @cached_property
    def customer_updates(self) -> DataFrame:
        return self.read("customer_updates")

    @cached_property
    def line_updates(self) -> DataFrame:
        return self.read("order_item_updates")

    @cached_property
    def uploads(self) -> DataFrame:
        return self.read("csv_lines")


def _candidate_file_names(table: str) -> list[str]:
    alias_file_names = [f"{TABLE_ALIASES[table]}.csv"] if table in TABLE_ALIASES else []
    return [f"{table}.parquet", f"{table}.csv", *alias_file_names]
