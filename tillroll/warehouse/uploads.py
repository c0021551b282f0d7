"""Classification of uploaded records for loading, and per-file reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.functions.money import from_cents, line_cents
from tillroll.runtime import materialize, union_by_name
from tillroll.sources.schemas import TABLE_ALIASES, get_primary_key
from tillroll.sources.uploads import OK, parse_uploads

UPLOADED_TABLES = ("customers", "store_orders", "order_items")
LOADED, DUPLICATE = "loaded", "duplicate"


def classify_uploads(
    uploads: DataFrame, table: str, delivered_df: DataFrame
) -> DataFrame:
    """Parse a table's uploads, reclassify ``ok`` records as loaded or duplicate, and materialise the result.

    The first valid record per primary key across all files is loaded, unless ``delivered_df`` already has that key.
    """
    key = get_primary_key(table)
    is_valid = F.col("status") == OK
    parsed_df = materialize(parse_uploads(uploads, table))
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy("line_id")).alias("place")
    )
    first_valid_df = (
        parsed_df.filter(is_valid)
        .select(key, "line_id", row_number)
        .filter("place = 1")
    )
    status = (
        F.when(F.col("place") == 1, LOADED)
        .when(is_valid, DUPLICATE)
        .otherwise(F.col("status"))
    )
    joined_df = parsed_df.join(
        first_valid_df.join(delivered_df, key, "left_anti").drop(key), "line_id", "left"
    )
    return materialize(joined_df.withColumn("status", status).drop("place"))


def reconcile_uploaded_files(
    uploads: DataFrame, classified: Mapping[str, DataFrame], fact: DataFrame
) -> DataFrame:
    """Return record counts by status and fact table totals for the loaded lines, per file and source table."""
    is_loaded = F.col("status") == LOADED

    def with_source_table(table: str, df: DataFrame) -> DataFrame:
        return df.withColumn("source_table", F.lit(TABLE_ALIASES.get(table, table)))

    source_tables = [TABLE_ALIASES.get(table, table) for table in classified]
    files_df = uploads.filter(F.col("source_table").isin(source_tables)).select(
        "file_name", "source_table"
    )
    status_dfs = [
        with_source_table(table, df.select("file_name", "status"))
        for table, df in classified.items()
    ]
    loaded = (
        classified["order_items"]
        .filter(is_loaded)
        .select("file_name", "order_item_id")
        .join(fact, "order_item_id")
    )
    is_unlinked = F.isnull("store_key") | F.isnull("product_key") | F.isnull("date_key")
    lines = loaded.select(
        "file_name",
        "customer_key",
        line_cents().alias("cents"),
        is_unlinked.alias("is_unlinked"),
    )
    return (
        union_by_name([files_df, *status_dfs, with_source_table("order_items", lines)])
        .groupBy("file_name", "source_table")
        .agg(
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(F.col("status") == DUPLICATE).alias("duplicates"),
            F.count_if(~F.col("status").isin(LOADED, DUPLICATE)).alias("rejected"),
            from_cents(total("cents")).alias("revenue"),
            F.count_if("is_unlinked").alias("unlinked_lines"),
            F.count("customer_key").alias("customer_lines"),
        )
    )
