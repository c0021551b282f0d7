"""Writers for tables, reports and metrics. Each overwrites any existing output with the same name."""

import json

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.runtime import materialize
from tillroll.sources import files

# RFC 4180 with a header. Spark's defaults would escape with backslashes and trim values.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from it.

    Partitioned tables are rebalanced first to avoid small files and split large partitions across tasks.
    """
    path = f"{folder}/{name}"
    output_df = frame.hint("rebalance", *partition_by) if partition_by else frame
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def write_csv(frame: DataFrame, folder: str, name: str) -> None:
    """Write ``name.csv``, a folder of CSV files that each have a header."""
    frame.write.mode("overwrite").options(**CSV_DIALECT).csv(f"{folder}/{name}.csv")


def write_report(
    frame: DataFrame, folder: str, name: str, *order: Column | str
) -> DataFrame:
    """Write a sorted CSV report and return its rows.

    Small reports produce a single file. Large ones produce several part files, named in sort order.
    """
    report = materialize(frame.orderBy(*order))
    write_csv(report, folder, name)
    return report


def write_json(spark: SparkSession, document: dict, folder: str, name: str) -> None:
    """Write a small document, such as model metrics, as the single file ``name.json``."""
    files.write_text(
        spark,
        f"{folder}/{name}.json",
        json.dumps(document, indent=2, default=str) + "\n",
    )
