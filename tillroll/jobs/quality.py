"""Data quality checks on the source tables. Failures are reported as result rows, not raised as exceptions."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import quality
from tillroll.sources.delivery import Delivery


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source table's primary key is unique, and count the duplicate rows."""
    return quality.check_primary_keys(Delivery(spark, data_dir).source_tables())


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the source tables."""
    return quality.check_foreign_keys(Delivery(spark, data_dir).source_tables())


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the source tables; none are expected."""
    return quality.count_nulls(Delivery(spark, data_dir).source_tables())


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose source total differs from quantity times price, or cannot be validated."""
    return quality.find_invalid_line_totals(Delivery(spark, data_dir).lines)


def source_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and total revenue from the raw source tables, for load reconciliation."""
    return quality.control_totals(Delivery(spark, data_dir).source_tables())
