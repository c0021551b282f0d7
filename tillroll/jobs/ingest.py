"""Ingestion jobs for CSV files and uploads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import cleanup
from tillroll.plans.quality import profile_columns, normalize_null_tokens
from tillroll.runtime import (
    cached,
    materialize,
    resolve_output_folder,
    run_concurrently,
    small_tasks,
)
from tillroll.sources import files
from tillroll.sources.delivery import Delivery
from tillroll.sources.schemas import ARRIVAL_TIME, business_fields
from tillroll.sources.sinks import write_table
from tillroll.sources.uploads import OK, LINEAGE_COLUMNS, parse_uploads


def arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the five source tables in full, and report row, null and distinct counts per column.

    Run it on a folder of CSV files to fail fast on missing files or malformed values before other jobs start.
    """
    tables = Delivery(spark, data_dir).source_tables()
    max_table_size = max(
        files.size(spark, Delivery(spark, data_dir).path_of(name)) for name in tables
    )
    with small_tasks(spark, max_table_size):
        return materialize(
            profile_columns(
                {name: df.drop(ARRIVAL_TIME) for name, df in tables.items()}
            )
        )


def ingest_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded order records into a typed table, and quarantine invalid records."""
    return _ingest(
        Delivery(spark, data_dir),
        "store_orders",
        resolve_output_folder(spark, output_dir),
    )


def ingest_order_items_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded order-line records into a typed table, and quarantine invalid records."""
    return _ingest(
        Delivery(spark, data_dir),
        "order_items",
        resolve_output_folder(spark, output_dir),
    )


def ingest_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded customer records into a typed table, and quarantine invalid records."""
    return _ingest(
        Delivery(spark, data_dir), "customers", resolve_output_folder(spark, output_dir)
    )


def null_token_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens in customer string columns with null, including the membership value "None"."""
    return normalize_null_tokens(
        Delivery(spark, data_dir).customers.drop("signup_date")
    )


def source_delivery_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated source tables with standardized locations and labels; return the spelling mapping.

    Other jobs can use the ``clean`` folder as their input. The original tables are not modified.
    """
    folder = resolve_output_folder(spark, output_dir)
    if files.qualify_path(spark, f"{folder}/clean") == files.qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            "The cleaned tables would replace the delivered ones; choose another output folder."
        )
    tables = {
        name: df.distinct()
        for name, df in Delivery(spark, data_dir).source_tables().items()
    }
    mapping = write_table(cleanup.spellings(tables), folder, "spellings")
    write_tasks = {
        name: partial(
            write_table,
            cleanup.standardize_labels(name, df, mapping),
            f"{folder}/clean",
            f"{name}.parquet",
        )
        for name, df in tables.items()
    }
    run_concurrently(spark, write_tasks)
    return mapping


def _ingest(source: Delivery, table: str, folder: str) -> DataFrame:
    """Write accepted and quarantined records, then read both back with their status and typed values."""
    columns = [field.name for field in business_fields(table)]
    is_valid = F.col("status") == OK
    with cached(parse_uploads(source.uploads, table)) as parsed_df:
        accepted_df = write_table(
            parsed_df.filter(is_valid).select("line_id", *columns),
            f"{folder}/accepted",
            table,
        )
        quarantined_df = write_table(
            parsed_df.filter(~is_valid).select(*LINEAGE_COLUMNS, "status"),
            f"{folder}/quarantine",
            table,
        )
    records = accepted_df.withColumn("status", F.lit(OK)).unionByName(
        quarantined_df, allowMissingColumns=True
    )
    return records.select("line_id", "status", *columns)
