"""Calendar expressions. Weekdays start at Monday = 0; sales weeks run from Tuesday to Monday."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_FEATURES = (
    "day_of_week",
    "day_of_month",
    "month",
    "quarter",
    "year",
    "is_weekend",
)
WEEKEND = (5, 6)


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar feature columns for a date, for use with ``withColumns``."""
    return {
        "day_of_week": F.weekday(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
        "is_weekend": F.weekday(date_col).isin(*WEEKEND).cast("int"),
    }


def week_ending(date_col: Column | str) -> Column:
    """Return the Monday on or after a date."""
    return F.next_day(F.date_sub(date_col, 1), "Mon")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
