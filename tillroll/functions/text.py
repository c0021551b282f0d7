"""String expressions for null tokens, names and strict parsing of typed values."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Placeholders that spreadsheets and export tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

UNKNOWN = "Unknown"

# Required format for each type. Spark's casts alone also accept " 7", "+7", "1d" or "2024-1".
_TYPE_PATTERNS = {
    "integer": "-?[0-9]+",
    "long": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_null_token(text: Column, keep: Collection[str] = ()) -> Column:
    return text.isin([token for token in NULL_TOKENS if token not in keep])


def null_if_token(text: Column, keep: Collection[str] = ()) -> Column:
    """Replace values that exactly match a null token with null, except for the tokens in ``keep``."""
    return F.when(~is_null_token(text, keep), text)


def or_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def full_name() -> Column:
    """Concatenate first and last name with a space, returning null only if both are null."""
    name_cols = ("first_name", "last_name")
    return F.when(F.coalesce(*name_cols).isNotNull(), F.concat_ws(" ", *name_cols))


def cast_value(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if the cast fails or yields a non-finite double."""
    value = text.try_cast(data_type)
    return (
        F.when(F.abs(value) < float("inf"), value)
        if data_type.typeName() == "double"
        else value
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast like ``cast_value``, but also return null if the string does not match the type's required format."""
    pattern = _TYPE_PATTERNS.get(data_type.typeName())
    value = cast_value(text, data_type)
    return F.when(text.rlike(rf"\A{pattern}\z"), value) if pattern else value
