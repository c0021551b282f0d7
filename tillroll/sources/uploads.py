"""Parsing of uploaded CSV text, one record per line.

Spark's ``from_csv`` tolerates invalid quoting and does not report why a record failed. Uploads need strict
validation, so lines are matched against the RFC 4180 grammar instead, in the JVM and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_token, parse_value
from tillroll.sources.schemas import (
    NULL_TOKEN_EXCEPTIONS,
    TABLE_ALIASES,
    business_fields,
    get_primary_key,
)

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "raw_line")

# Matches a quoted or unquoted field. Possessive quantifiers never backtrack, so lines may be of any length.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def parse_uploads(uploads: DataFrame, table: str) -> DataFrame:
    """Parse a table's uploaded records into lineage columns, a ``status`` and typed values (null unless ``ok``).

    Headers and empty lines are skipped. The status is ``malformed`` for invalid quoting or a wrong field
    count, and ``bad_value`` for a missing primary key or a field that cannot be parsed as its type.
    """
    fields = business_fields(table)
    line = F.col("raw_line")
    is_record = (F.col("line_no") != 1) & (line != "")
    records = uploads.filter(
        (F.col("source_table") == TABLE_ALIASES.get(table, table)) & is_record
    )

    delimited = F.concat(F.lit(","), line)
    is_well_formed = delimited.rlike(rf"\A(?:,(?:{_FIELD_PATTERN})){{{len(fields)}}}\z")
    cells = F.when(
        is_well_formed,
        F.regexp_extract_all(delimited, F.lit(f",({_FIELD_PATTERN})"), 1),
    )
    string_values = [
        null_if_token(
            _unquote(F.get("cells", index)), NULL_TOKEN_EXCEPTIONS.get(field.name, ())
        ).alias(field.name)
        for index, field in enumerate(fields)
    ]
    typed_values = {
        field.name: parse_value(F.col("texts")[field.name], field.dataType)
        for field in fields
    }
    parse_failures = F.array(
        [
            F.col("texts")[name].isNotNull() & F.col(name).isNull()
            for name in typed_values
        ]
    )
    status = (
        F.when(F.col("cells").isNull(), MALFORMED)
        .when(
            F.col(get_primary_key(table)).isNull()
            | F.array_contains(parse_failures, True),
            BAD_VALUE,
        )
        .otherwise(OK)
    )
    return (
        records.withColumn("cells", cells)
        .withColumn("texts", F.struct(string_values))
        .withColumns(typed_values)
        .withColumn("status", status)
        .select(
            *LINEAGE_COLUMNS,
            "status",
            *[F.when(F.col("status") == OK, F.col(c)).alias(c) for c in typed_values],
        )
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
