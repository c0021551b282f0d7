"""Totals and ratios with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change, or null if ``previous`` is not positive."""
    return F.when(previous > 0, (current - previous) * 100.0 / previous)
