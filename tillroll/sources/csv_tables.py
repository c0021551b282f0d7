"""Read and write source tables as CSV files with a header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillroll.functions.text import cast_value, null_if_token, parse_value
from tillroll.sources.schemas import NULL_TOKEN_EXCEPTIONS, SCHEMAS, business_fields
from tillroll.sources.sinks import CSV_DIALECT, write_csv


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV file or folder and apply the table's declared schema.

    Columns are matched by name. Values are read as strings first so null tokens become null in columns of
    any type. A missing required column raises immediately. A record with the wrong number of fields fails
    any job that reads one of its columns; a value that cannot be cast fails only jobs that read that value.
    """
    required = business_fields(table)
    raw_df = _read_as_strings(
        spark,
        path,
        has_text=any(field.dataType.typeName() == "string" for field in required),
    )
    missing_columns = [
        field.name for field in required if field.name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the columns {', '.join(missing_columns)} of {table}."
        )
    null_columns = {
        name: F.lit(None).cast("string")
        for name in SCHEMAS[table].names
        if name not in raw_df.columns
    }
    return raw_df.withColumns(null_columns).select(
        [_cast_field(table, field) for field in SCHEMAS[table]]
    )


def write_csv_table(df: DataFrame, folder: str, table: str) -> None:
    """Export a source table in the format expected by ``read_csv_table``."""
    write_csv(
        df.select([field.name for field in business_fields(table)]), folder, table
    )


def _read_as_strings(spark: SparkSession, path: str, has_text: bool) -> DataFrame:
    """Read all columns as strings. Files are split across tasks unless they contain multiline quoted values."""

    def read_csv(multiline: bool) -> DataFrame:
        # Column pruning would stop the parser from validating each record's field count.
        strict_options = {
            "mode": "FAILFAST",
            "enforceSchema": False,
            "columnPruning": False,
        }
        return spark.read.options(
            **CSV_DIALECT, **strict_options, multiLine=multiline
        ).csv(path)

    file_path = F.col("_metadata.file_path")
    unbalanced_quote_lines = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    multiline_paths = (
        [p for (p,) in unbalanced_quote_lines.select(file_path).distinct().collect()]
        if has_text
        else []
    )
    if not multiline_paths:
        return read_csv(multiline=False)
    multiline_df = read_csv(multiline=True).filter(file_path.isin(multiline_paths))
    return multiline_df.unionByName(
        read_csv(multiline=False).filter(~file_path.isin(multiline_paths))
    )


def _cast_field(table: str, field: StructField) -> Column:
    raw_value = F.col(field.name)
    type_name = field.dataType.typeName()
    normalized = null_if_token(
        raw_value, keep=NULL_TOKEN_EXCEPTIONS.get(field.name, ())
    )
    if type_name == "string":
        return normalized.alias(field.name)
    # Casting handles any numeric format, but dates need strict parsing: a cast would read "2024-1" as January 1.
    value = (
        parse_value(raw_value, field.dataType)
        if type_name == "date"
        else cast_value(raw_value, field.dataType)
    )
    error_message = F.concat(
        F.lit(f"{table}.{field.name} is no {field.dataType.simpleString()}: "),
        raw_value,
    )
    return F.coalesce(
        value, F.when(normalized.isNotNull(), F.raise_error(error_message))
    ).alias(field.name)
