"""Column expressions and naming helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def text_or_empty(text: Column | str) -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(key_col: str) -> Column:
    """Return whether a row is in the 20% holdout set excluded from training. Null keys are never held out."""
    return (F.crc32(F.col(key_col).cast("string")) % FOLDS).eqNullSafe(0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body`` by aggregating an empty array. Spark otherwise recomputes it in lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_expr)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
