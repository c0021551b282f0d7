"""Jobs for full loads, incremental loads and corrections of the star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lookup import BitmapKeyFilter
from tillroll.plans import star
from tillroll.runtime import resolve_output_folder, run_concurrently
from tillroll.sources.delivery import Delivery
from tillroll.sources.sinks import write_table
from tillroll.sources.uploads import LINEAGE_COLUMNS
from tillroll.warehouse import load
from tillroll.warehouse.current import Warehouse
from tillroll.warehouse.incremental import IncrementalFact
from tillroll.warehouse.keys import SurrogateKeyMap
from tillroll.warehouse.mart_refresh import StoreMonthMart
from tillroll.warehouse.merges import CorrectedFact, CustomerDimension
from tillroll.warehouse.uploads import (
    LOADED,
    UPLOADED_TABLES,
    reconcile_uploaded_files,
    classify_uploads,
)


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the four dimensions and the fact table, validate the fact keys, and return per-table totals.

    If ``database`` is set, also register the tables in the catalog so analysts can query them by name.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = load.load_warehouse(Delivery(spark, data_dir), folder)
    if database:
        load.register_tables(tables, folder, database)
    return load.load_totals(tables)


def warehouse_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a delivery and its order line corrections into the incremental warehouse and return its totals.

    Unlike ``warehouse_load``, this writes only changed data. ``warehouse_marts`` reads the result.
    """
    source = Delivery(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.load(source.source_tables())
    if source.has("order_item_updates"):
        warehouse.correct(source.line_updates)
    tables = warehouse.tables()
    load.check_fact_keys(tables)
    return load.load_totals(tables)


def uploads_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV files into the incremental warehouse and return a per-file reconciliation.

    Each id is loaded once, and foreign keys are resolved across files and tables. Invalid and duplicate records
    are written to the ``quarantine`` folder with their source location, raw text and rejection reason (``status``).
    """
    source = Delivery(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    source_tables = source.source_tables()
    is_loaded = F.col("status") == LOADED

    def classify_and_quarantine(table: str) -> DataFrame:
        records = classify_uploads(source.uploads, table, source_tables[table])
        write_table(
            records.filter(~is_loaded).select(*LINEAGE_COLUMNS, "status"),
            f"{warehouse.folder}/quarantine",
            table,
        )
        return records

    warehouse.load(source_tables)
    classified = run_concurrently(
        spark,
        {table: partial(classify_and_quarantine, table) for table in UPLOADED_TABLES},
    )
    warehouse.load(
        source_tables
        | {table: records.filter(is_loaded) for table, records in classified.items()},
        increment=True,
    )
    loaded_lines_filter = BitmapKeyFilter(
        classified["order_items"].filter(is_loaded), "order_item_id"
    )
    return reconcile_uploaded_files(
        source.uploads,
        classified,
        warehouse.tables(near=loaded_lines_filter)[load.FACT],
    )


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension."""
    dimension = star.dim_customer(Delivery(spark, data_dir).customers)
    return write_table(
        dimension, resolve_output_folder(spark, output_dir), "dim_customer"
    )


def dim_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the store dimension."""
    dimension = star.dim_store(Delivery(spark, data_dir).stores)
    return write_table(dimension, resolve_output_folder(spark, output_dir), "dim_store")


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension."""
    dimension = star.dim_product(Delivery(spark, data_dir).products)
    return write_table(
        dimension, resolve_output_folder(spark, output_dir), "dim_product"
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension, covering all order dates."""
    dimension = star.dim_date(Delivery(spark, data_dir).orders)
    return write_table(dimension, resolve_output_folder(spark, output_dir), "dim_date")


def fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table: one row per order line, with dimension keys and a recomputed total."""
    return load.write_fact(
        Delivery(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def dim_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's location and membership, with validity periods."""
    source = Delivery(spark, data_dir)
    history = star.dim_customer_history(source.customers, source.customer_updates)
    return write_table(
        history, resolve_output_folder(spark, output_dir), "dim_customer_history"
    )


def dimension_surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to customers, stores and products, then to new customers in the change feed."""
    source = Delivery(spark, data_dir)
    key_map = SurrogateKeyMap(spark, resolve_output_folder(spark, output_dir))
    key_map.extend(
        1, customer=source.customers, store=source.stores, product=source.products
    )
    key_map.extend(2, customer=source.customer_updates.filter(~F.col("is_deleted")))
    return key_map.read()


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Load the fact table in resumable batches by arrival quarter and return each batch's monthly totals.

    Late-arriving rows for any quarter are loaded when delivered. If ``today`` is set, its quarter is deferred.
    """
    source = Delivery(spark, data_dir)
    fact = IncrementalFact(spark, resolve_output_folder(spark, output_dir))
    fact.catch_up(source.lines, source.orders, today)
    return fact.monthly_totals()


def fact_sales_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections, voids and missing order lines into the stored sales fact table."""
    source = Delivery(spark, data_dir)
    fact = CorrectedFact(spark, resolve_output_folder(spark, output_dir), source.orders)
    fact.load(source.lines)
    fact.merge(source.line_updates)
    measures = ("quantity", "unit_price", "line_total")
    return fact.read().select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        *measures,
        "last_update_id",
    )


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored customer dimension, overwriting old values (SCD Type 1)."""
    source = Delivery(spark, data_dir)
    dimension = CustomerDimension(spark, resolve_output_folder(spark, output_dir))
    dimension.load(source.customers)
    dimension.merge(source.customer_updates)
    return dimension.read().drop("changed_at")


def store_month_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the store-month aggregates affected by new line corrections and return their old and new values."""
    source = Delivery(spark, data_dir)
    mart = StoreMonthMart(
        spark, resolve_output_folder(spark, output_dir), source.orders, source.stores
    )
    mart.load(source.lines)
    return mart.refresh(source.line_updates)
