"""Data quality checks. Failures are reported in the results and never fail a job.

``tables`` maps source table names to their raw DataFrames, including duplicates.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.functions.money import from_cents, line_cents, to_cents
from tillroll.functions.text import is_null_token, null_if_token
from tillroll.plans.sales import deduplicate_orders_for_skew_join
from tillroll.runtime import create_local_df, union_by_name
from tillroll.sources.schemas import get_primary_key

# (child table, parent table) pairs, joined on the parent's primary key.
FOREIGN_KEYS = (
    ("store_orders", "customers"),
    ("store_orders", "stores"),
    ("order_items", "store_orders"),
    ("order_items", "products"),
)

OK = "ok"


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct primary keys and duplicated primary keys in each table."""
    checks = (
        _row_counts(df, get_primary_key(table)).agg(
            F.lit(table).alias("table_name"),
            total("rows").alias("row_count"),
            F.count(get_primary_key(table)).alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        )
        for table, df in tables.items()
    )
    surplus = F.col("row_count") - F.col("distinct_keys")
    return union_by_name(checks).withColumns(
        {"surplus_rows": surplus, "passed": surplus == 0}
    )


def check_references(
    relationships: Iterable[tuple[str, DataFrame, DataFrame]],
) -> DataFrame:
    """Count orphan rows and keys for each (table name, child keys, parent keys) relationship.

    Both DataFrames must have a single column. Rows are pre-aggregated by key to avoid a skewed join.
    """
    is_orphan = F.col("id").isNotNull() & F.col("found").isNull()
    checks = (
        _row_counts(child_keys.toDF("id"), "id")
        .join(
            parent_keys.toDF("id").distinct().withColumn("found", F.lit(True)),
            "id",
            "left",
        )
        .agg(
            F.lit(table).alias("table_name"),
            F.lit(child_keys.columns[0]).alias("column_name"),
            total("rows").alias("row_count"),
            total(F.when(F.col("id").isNull(), F.col("rows"))).alias("null_rows"),
            total(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
        for table, child_keys, parent_keys in relationships
    )
    return union_by_name(checks).withColumn("passed", F.col("orphan_rows") == 0)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``check_references`` on every foreign key in the source tables."""
    return check_references(
        (
            child,
            tables[child].select(get_primary_key(parent)),
            tables[parent].select(get_primary_key(parent)),
        )
        for child, parent in FOREIGN_KEYS
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column, scanning each table once. Null tokens are not counted."""
    checks = (
        df.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            *[F.count_if(F.col(name).isNull()).alias(name) for name in df.columns],
        ).unpivot(["table_name", "row_count"], df.columns, "column_name", "null_count")
        for table, df in tables.items()
    )
    passed = (F.col("null_count") == 0).alias("passed")
    return union_by_name(checks).select(
        "table_name", "column_name", "row_count", "null_count", passed
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once."""
    counts = union_by_name(
        _value_counts(df).withColumn("table_name", F.lit(table))
        for table, df in tables.items()
    )
    # Empty tables produce no value counts, but their columns must still appear in the profile.
    table_columns = [
        (table, name) for table, df in tables.items() for name in df.columns
    ]
    all_columns_df = create_local_df(
        counts.sparkSession, table_columns, "table_name string, column_name string"
    )
    return (
        union_by_name([all_columns_df, counts])
        .groupBy("table_name", "column_name")
        .agg(
            total("rows").alias("row_count"),
            total(F.when(F.col("is_null"), F.col("rows"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with each table's row count and the sum of line totals before and after deduplication."""
    tables_by_count_column = {
        "store_rows": "stores",
        "product_rows": "products",
        "customer_rows": "customers",
        "order_rows": "store_orders",
    }
    line_totals = (
        tables["order_items"]
        .groupBy("order_item_id")
        .agg(
            F.count("*").alias("copies"),
            F.first(to_cents(F.col("line_total"))).alias("cents"),
        )
        .agg(
            total("copies").alias("line_rows"),
            from_cents(total(F.col("copies") * F.col("cents"))).alias(
                "delivered_total"
            ),
            from_cents(total("cents")).alias("deduplicated_total"),
        )
    )
    counts = [
        tables[table].agg(F.count("*")).scalar().alias(name)
        for name, table in tables_by_count_column.items()
    ]
    return line_totals.select(*counts, "*")


def measure_error_reason() -> Column:
    """Return the reason a source line total is invalid, or null if it equals quantity times price."""
    difference = _total_difference()
    return F.when(difference.isNull(), "missing_value").when(
        difference != 0, "wrong_total"
    )


def find_invalid_line_totals(lines: DataFrame) -> DataFrame:
    """Return the lines flagged by ``measure_error_reason``. Only those lines are shuffled for deduplication."""
    validated_lines = lines.select(
        "order_item_id",
        "order_id",
        "line_total",
        from_cents(line_cents()).alias("expected_total"),
        from_cents(_total_difference()).alias("difference"),
        measure_error_reason().alias("problem"),
    )
    return validated_lines.filter(F.col("problem").isNotNull()).distinct()


def validate_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column with each line's first failed check (order, product, measures), or ``ok``."""
    verdict = (
        F.when(F.col("has_order").isNull(), "unknown_order")
        .when(F.col("has_product").isNull(), "unknown_product")
        .otherwise(F.coalesce(measure_error_reason(), F.lit(OK)))
    )
    deduped_orders = deduplicate_orders_for_skew_join(orders, "order_date").withColumn(
        "has_order", F.lit(True)
    )
    return (
        lines.join(deduped_orders, "order_id", "left")
        .join(
            products.select("product_id", F.lit(True).alias("has_product")),
            "product_id",
            "left",
        )
        .select(*lines.columns, verdict.alias("verdict"))
    )


def normalize_null_tokens(df: DataFrame) -> DataFrame:
    """Replace null tokens in string columns with null, and count each row's replacements in ``cleared``."""
    string_columns = {
        name: F.col(name) for name, data_type in df.dtypes if data_type == "string"
    }
    null_token_count = sum(
        F.when(is_null_token(column), 1).otherwise(0)
        for column in string_columns.values()
    )
    normalized_columns = {
        name: null_if_token(column) for name, column in string_columns.items()
    }
    return df.withColumn("cleared", null_token_count).withColumns(normalized_columns)


def _total_difference() -> Column:
    return to_cents(F.col("line_total")) - line_cents()


def _row_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("rows"))


def _value_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``is_null`` and a ``rows`` count for each distinct value of each column.

    Multiple distinct counts in one aggregation would store a field and a counter per column with every value.
    Unpivoting columns of the same type into one field keeps task memory close to the size of the values alone.
    """
    dtypes = {name: "bigint" if dtype == "int" else dtype for name, dtype in df.dtypes}
    fields = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    exprs = []
    for index, (name, col_type) in enumerate(dtypes.items()):
        exprs += [
            F.lit(index),
            *[
                (F.col(name) if dtype == col_type else F.lit(None)).cast(dtype)
                for dtype in fields
            ],
        ]
    unpivoted_df = df.select(
        F.stack(F.lit(len(dtypes)), *exprs).alias("place", *fields.values())
    )
    counts = unpivoted_df.groupBy(unpivoted_df.columns).agg(F.count("*").alias("rows"))
    is_null = reduce(and_, map(F.isnull, fields.values()))
    return counts.select(
        F.get(F.lit(df.columns), "place").alias("column_name"),
        is_null.alias("is_null"),
        "rows",
    )
