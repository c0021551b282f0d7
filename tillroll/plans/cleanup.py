"""Standardise the spelling of locations and labels in an input batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import is_null_token
from tillroll.runtime import union_by_name
from tillroll.sources.schemas import NULL_TOKEN_EXCEPTIONS

# Location and label columns by table. Columns with the same name share their canonical spellings.
LABELS = {
    "stores": ("city", "state", "store_type"),
    "products": ("category",),
    "customers": ("city", "state", "membership_type"),
    "store_orders": ("order_channel",),
}


def spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map each ``raw_value`` to its ``clean_value`` and ``row_count``, per ``table_name`` and ``column_name``.

    Values are trimmed and null tokens become null. Case variants map to the most frequent variant, with
    ties broken by code point order. The input tables must already be deduplicated.
    """
    unpivoted = union_by_name(
        tables[table]
        .unpivot([], list(columns), "column_name", "raw_value")
        .withColumn("table_name", F.lit(table))
        for table, columns in LABELS.items()
    )
    trimmed = F.trim("raw_value")
    null_checks = (
        F.when(F.col("column_name") == name, is_null_token(trimmed, exceptions))
        for name, exceptions in NULL_TOKEN_EXCEPTIONS.items()
    )
    counts = (
        unpivoted.dropna()
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    variants = counts.withColumn(
        "form", F.when(~F.coalesce(*null_checks, is_null_token(trimmed)), trimmed)
    )
    # The windows run over aggregated counts, so their size depends on the number of variants, not input rows.
    variant_counts = variants.withColumn(
        "rows", F.sum("row_count").over(Window.partitionBy("column_name", "form"))
    )
    variant_window = Window.partitionBy("column_name", F.lower("form")).orderBy(
        F.desc("rows"), "form"
    )
    clean_value = F.first("form").over(variant_window).alias("clean_value")
    return variant_counts.select(
        "table_name", "column_name", "raw_value", clean_value, "row_count"
    )


def standardize_labels(table: str, df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply the ``spellings`` mapping to a table. Spark broadcasts a column's mapping if it is small enough."""
    for name in LABELS.get(table, ()):
        column_mapping = mapping.filter(
            (F.col("table_name") == table) & (F.col("column_name") == name)
        )
        joined = df.join(
            column_mapping.select(F.col("raw_value").alias(name), "clean_value"),
            name,
            "left",
        )
        df = joined.withColumn(name, F.col("clean_value")).select(df.columns)
    return df
