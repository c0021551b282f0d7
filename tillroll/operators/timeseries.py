"""Window operations on time series with at most one row per key and date.

Aggregate to that grain first. Window partition size is then bounded by the number of dates regardless
of order volume, even for a series without keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LagSpec:
    """Lag and rolling mean features for a measure. Steps and spans count rows, not calendar days."""

    measure: str
    steps: tuple[int, ...] = (1, 7, 14)
    spans: tuple[int, ...] = (7, 14)

    def lag_name(self, step: int) -> str:
        return f"{self.measure}_lag_{step}"

    def mean_name(self, span: int) -> str:
        return f"{self.measure}_rolling_{span}"

    @property
    def names(self) -> tuple[str, ...]:
        return (*map(self.lag_name, self.steps), *map(self.mean_name, self.spans))


def with_lags(
    series: DataFrame, lags: LagSpec, keys: Sequence[str] = (), date: str = "order_date"
) -> DataFrame:
    """Add lagged values and rolling means over preceding rows. Both are null until there is enough history."""
    date_window = Window.partitionBy(*keys).orderBy(date)
    features = {
        lags.lag_name(step): F.lag(lags.measure, step).over(date_window)
        for step in lags.steps
    }
    for span in lags.spans:
        rolling_window = date_window.rowsBetween(-span, -1)
        is_full = F.count(lags.measure).over(rolling_window) == span
        features[lags.mean_name(span)] = F.when(
            is_full, F.avg(lags.measure).over(rolling_window)
        )
    return series.withColumns(features)


def get_latest_rows(series: DataFrame, keys: Sequence[str], n: int = 1) -> DataFrame:
    """Return the latest ``n`` rows per key by ``order_date``, ranked in ``age`` (1 is the most recent)."""
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("order_date"))
    return series.withColumn("age", F.row_number().over(recency_window)).filter(
        F.col("age") <= n
    )


def next_period_lags(
    series: DataFrame, lags: LagSpec, keys: Sequence[str]
) -> DataFrame:
    """Return each key's ``last_sale_date`` and next-period lag features, where lag 1 is the latest value."""
    age, value = F.col("age"), F.col(lags.measure)
    lag_exprs = [
        F.max(F.when(age == step, value)).alias(lags.lag_name(step))
        for step in lags.steps
    ]
    mean_exprs = [
        F.when(F.count("*") >= span, F.avg(F.when(age <= span, value))).alias(
            lags.mean_name(span)
        )
        for span in lags.spans
    ]
    latest_rows = get_latest_rows(series, keys, max(lags.steps + lags.spans))
    return latest_rows.groupBy(*keys).agg(
        F.max("order_date").alias("last_sale_date"), *lag_exprs, *mean_exprs
    )


def fill_gaps(series: DataFrame, date: str, step_days: int) -> DataFrame:
    """Add a row of nulls for each missing date between the first and last rows of a series."""
    gap_end = F.coalesce(
        F.date_sub(F.lead(date).over(Window.orderBy(date)), step_days), date
    )
    dates = F.sequence(date, "gap_end", F.make_dt_interval(F.lit(step_days)))
    values = {
        name: F.when(F.col("gap_step") == 0, F.col(name)) for name in series.columns
    }
    return (
        series.withColumn("gap_end", gap_end)
        .select("*", F.posexplode(dates).alias("gap_step", "gap_date"))
        .withColumns({**values, date: F.col("gap_date")})
        .select(series.columns)
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, date: str, value_column: str
) -> DataFrame:
    """Join each event to its key's latest non-null ``value_column`` on or before the event date.

    Both sides are unioned into one timeline per key and forward-filled, so each event matches at most one state.
    """
    timeline = events.withColumn("is_event", F.lit(True)).unionByName(
        states.select(key, date, value_column, F.lit(False).alias("is_event")),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date, "is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        value_column, F.last(value_column, ignorenulls=True).over(fill_window)
    )
    return forward_filled.filter("is_event").drop("is_event")


def last_date(df: DataFrame, date: str = "order_date") -> Column:
    """Return the latest date as a scalar subquery. Materialise ``df`` first if it is also read elsewhere."""
    return df.agg(F.max(date)).scalar()
