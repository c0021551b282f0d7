"""Helpers for collecting results and comparing them with reference SQL run on the same input files."""

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.jobs.sql import definition, with_shared_views
from tillroll.sources.schemas import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement))


def select(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement that may reference the shared views and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_views(statement)).to_pandas()


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def read_csv_records(path: str) -> list[dict[str, str]]:
    """Read all records from a directory of CSV part files, preserving write order."""
    records = []
    for part_path in sorted(Path(path).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, definition(job_name)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted row tuples. Float columns are the last sort keys so that rounding errors cannot reorder rows."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by(
        [(field.name, "ascending") for field in sort_fields], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted
