"""Reports on recent weeks that avoid joining the full history.

The latest sale date is known only after the join, since the most recent orders may be bookings without
lines. Each report therefore tries a padded lookback window from the latest order date, and falls back to
the full history if that window is too short. Both paths return the same result.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lookup import KeyFilter
from tillroll.plans import menu, series
from tillroll.plans.sales import dated_line_sales, order_sales
from tillroll.runtime import materialize

# Extra lookback to allow for advance bookings and days when the chain was closed.
LOOKBACK_BUFFER_DAYS = 30


def category_trends(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each category's sales in the last 30 days with the previous 30 days."""

    def compute_daily_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
        return materialize(
            menu.category_totals(dated_line_sales(lines, orders), products)
        )

    required_days = 2 * menu.PERIOD_DAYS
    start_date = _lookback_start(orders, required_days)
    daily_totals = compute_daily_totals(*_filter_since(start_date, lines, orders))
    if (_max_order_date(daily_totals) - start_date).days < required_days:
        daily_totals = compute_daily_totals(lines, orders)
    return menu.category_trends(daily_totals)


def recent_sales_trend(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return chain-wide totals for the latest 28 days with sales."""
    start_date = _lookback_start(orders, series.TREND_DAYS)
    daily_totals = materialize(
        series.network_days(order_sales(*_filter_since(start_date, lines, orders)))
    )
    if daily_totals.count() < series.TREND_DAYS:
        daily_totals = series.network_days(order_sales(lines, orders))
    return series.sales_trend(daily_totals)


def _max_order_date(df: DataFrame) -> date:
    return df.agg(F.max("order_date")).first()[0] or date.min


def _lookback_start(orders: DataFrame, lookback_days: int) -> date:
    max_date = _max_order_date(orders)
    return max_date - min(
        timedelta(lookback_days + LOOKBACK_BUFFER_DAYS), max_date - date.min
    )


def _filter_since(
    start_date: date, lines: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    recent_orders = orders.filter(F.col("order_date") >= start_date.isoformat())
    return KeyFilter(recent_orders, "order_id").sift(lines), recent_orders
