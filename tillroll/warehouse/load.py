"""Full load of the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.functions.money import from_cents, to_cents
from tillroll.plans import star
from tillroll.runtime import run_concurrently, union_by_name
from tillroll.sources import files
from tillroll.sources.delivery import Delivery
from tillroll.sources.sinks import write_table

FACT = "fact_sales"

# Maps each foreign key of the fact table to the dimension and column it references.
FACT_KEYS = {
    "customer_key": ("dim_customer", "customer_id"),
    "store_key": ("dim_store", "store_id"),
    "product_key": ("dim_product", "product_id"),
    "date_key": ("dim_date", "date_id"),
}


class BrokenReferenceError(RuntimeError):
    """Raised when a written fact row references a missing dimension row."""


def write_fact(source: Delivery, folder: str) -> DataFrame:
    """Write the fact table partitioned by ``month_key`` (yyyyMM) and return it as read back from storage."""
    fact_df = star.fact_sales(
        source.lines, source.orders, source.products, source.stores, source.customers
    )
    with_month_df = fact_df.withColumn(
        "month_key", F.floor(F.col("date_key") / 100).cast("int")
    )
    return write_table(with_month_df, folder, FACT, partition_by=("month_key",)).select(
        fact_df.columns
    )


def load_warehouse(source: Delivery, folder: str) -> dict[str, DataFrame]:
    """Overwrite all five tables, validate foreign keys, and return the tables as read back from storage."""
    dimensions = {
        "dim_customer": star.dim_customer(source.customers),
        "dim_store": star.dim_store(source.stores),
        "dim_product": star.dim_product(source.products),
        "dim_date": star.dim_date(source.orders),
    }
    write_tasks = {
        name: partial(write_table, df, folder, name) for name, df in dimensions.items()
    }
    tables = run_concurrently(
        source.spark, {**write_tasks, FACT: partial(write_fact, source, folder)}
    )
    check_fact_keys(tables)
    return tables


def check_fact_keys(tables: dict[str, DataFrame]) -> None:
    """Raise ``BrokenReferenceError`` if any non-null foreign key in the fact table has no dimension row."""
    dimension_keys = union_by_name(
        tables[dimension].select(
            F.lit(key).alias("key"), F.col(column).cast("long").alias("value")
        )
        for key, (dimension, column) in FACT_KEYS.items()
    )
    key_counts = (
        tables[FACT]
        .unpivot([], list(FACT_KEYS), "key", "value")
        .dropna()
        .groupBy("key", "value")
        .count()
    )
    orphan_counts = (
        key_counts.join(dimension_keys, ["key", "value"], "left_anti")
        .groupBy("key")
        .sum("count")
    )
    violations = [
        f"{key} in {row_count} rows"
        for key, row_count in sorted(orphan_counts.collect())
    ]
    if violations:
        raise BrokenReferenceError(
            f"{FACT} has keys without a dimension row: {', '.join(violations)}."
        )


def register_tables(tables: dict[str, DataFrame], folder: str, database: str) -> None:
    """Register the loaded warehouse tables as external tables of ``database`` in the session catalog.

    Existing tables keep their definitions and are only refreshed.
    """
    spark = tables[FACT].sparkSession
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    for name, df in tables.items():
        sql_params = {
            "table": f"{database}.{name}",
            "path": files.qualify_path(spark, f"{folder}/{name}"),
        }
        table_ddl = f"({df.schema.toDDL()}) USING parquet"
        if name == FACT:
            table_ddl += " PARTITIONED BY (month_key INT)"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) {table_ddl} LOCATION :path",
            sql_params,
        )
        spark.catalog.refreshTable(sql_params["table"])
    spark.sql(
        "REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS",
        {"table": f"{database}.{FACT}"},
    )


def load_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's row count, plus total quantity and revenue for the fact table."""
    measures = {
        "total_quantity": total("quantity"),
        "total_revenue": from_cents(total(to_cents(F.col("line_total")))),
    }
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *[
                (expr if name == FACT else F.lit(None)).alias(measure)
                for measure, expr in measures.items()
            ],
        )
        for name, df in tables.items()
    )
