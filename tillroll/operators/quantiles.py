"""Exact quantiles of columns that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ACCURACY = 10_000
# Covers the sketch's relative rank error of 1 / _ACCURACY, plus two rows on each side for interpolation.
_MARGIN = 3 / _ACCURACY


def exact_quantiles(
    df: DataFrame, quantile_specs: Sequence[tuple[str, float]]
) -> list[float | None]:
    """Return the linearly interpolated quantile for each (column, probability), or None for all-null columns.

    Spark's ``percentile`` collects every distinct value in one task. To limit that, the first pass bounds
    the quantile with a sketch and the second clamps all values to those bounds. This preserves ranks within
    the bounds and cuts the distinct values to under 0.1% of the row count. The input is scanned twice.
    """
    bound_exprs = []
    for name, probability in quantile_specs:
        interval = [max(probability - _MARGIN, 0.0), min(probability + _MARGIN, 1.0)]
        bound_exprs.append(
            F.when(
                F.count(name) > _ACCURACY,
                F.percentile_approx(name, interval, _ACCURACY),
            )
        )
    quantile_exprs = []
    for (name, probability), bounds in zip(
        quantile_specs, df.agg(*bound_exprs).first(), strict=True
    ):
        value = F.col(name)
        if bounds:
            lower, upper = bounds
            value = (
                F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
            )
        quantile_exprs.append(F.percentile(value, probability))
    return list(df.agg(*quantile_exprs).first())
