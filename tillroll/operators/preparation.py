"""Feature preprocessing that is fitted on one dataset and applied to others."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.operators.ordering import with_row_index
from tillroll.operators.quantiles import exact_quantiles
from tillroll.runtime import materialize

BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 48

# Bin edges lie on a logarithmic grid with a step size of 1 / _GRID.
_GRID = 1_000


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns."""
    results = exact_quantiles(rows, [(name, 0.5) for name in columns])
    return {
        name: median
        for name, median in zip(columns, results, strict=True)
        if median is not None
    }


def band_edges(rows: DataFrame, bands: Mapping[str, int]) -> dict[str, list[float]]:
    """Compute edges that split each column into at most ``bands[name]`` bins, omitting all-null columns.

    Higher bins hold progressively fewer rows, because sales values are most spread out in the upper tail.
    Rounding to a grid keeps the percentile aggregation state small and, unlike a sketch, is deterministic.
    """

    def build_quantiles_expr(name: str) -> Column:
        probabilities = ", ".join(
            f"{1 - (band / bands[name]) ** 3!r}D" for band in range(1, bands[name])
        )
        return F.percentile(
            F.rint(F.asinh(name) * _GRID), F.expr(f"array({probabilities})")
        )

    quantiles = rows.agg(*map(build_quantiles_expr, bands)).first()
    return {
        name: sorted(
            {
                math.sinh((math.floor(position) + 0.5) / _GRID)
                for position in grid_positions
            }
        )
        for name, grid_positions in zip(bands, quantiles, strict=True)
        if grid_positions
    }


@dataclass(frozen=True)
class Scaling:
    """Standard scaler using the population standard deviation, where Spark's uses the sample one."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Scaling":
        def build_stats_expr(name: str) -> Column:
            # Detect constant columns by range, since rounding can give them a tiny nonzero standard deviation.
            has_variance = F.min(name) < F.max(name)
            mean = F.coalesce(
                F.when(has_variance, F.avg(name)), F.min(name), F.lit(0.0)
            )
            stddev = F.when(has_variance, F.stddev_pop(name)).otherwise(1.0)
            return F.struct(mean.alias("mean"), stddev.alias("deviation")).alias(name)

        stats = rows.agg(*map(build_stats_expr, columns)).first()
        return cls(
            means={name: stats[name].mean for name in columns},
            deviations={name: stats[name].deviation for name in columns},
        )

    def scaled(self) -> list[Column]:
        """Return the standardised columns under their original names. Constant columns become 0."""
        return [
            ((F.col(name) - self.means[name]) / self.deviations[name]).alias(name)
            for name in self.means
        ]


@dataclass(frozen=True)
class Indicators:
    """One-hot encoder that maps each value to its slot (index) in the encoded vector.

    Slots are zero-based and ordered by column, then by ascending value within each column.
    The lookup table stays a DataFrame: it is broadcast when small and shuffled otherwise.
    """

    columns: list[str]
    levels: DataFrame
    first_slots: dict[str, int]
    commonest_slots: dict[str, int]
    width: int
    size_in_bytes: int

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], order_by_frequency: bool = False
    ) -> "Indicators":
        """Assign a slot to each distinct value and record each column's mode.

        With ``order_by_frequency``, slots are assigned by descending frequency across all columns.
        """
        counts = _count_levels(rows, columns).withColumn(
            "rarity", -F.col("rows") * int(order_by_frequency)
        )
        slots = with_row_index(counts, "slot", "rarity", "feature", "number", "level")
        slots = materialize(slots.withColumn("slot", F.col("slot").cast("int")))
        feature_stats = (
            slots.groupBy("feature")
            .agg(
                F.min("slot").alias("first"),
                F.min_by("slot", _frequency_sort_key()).alias("commonest"),
                F.count("*").alias("levels"),
                F.sum(F.octet_length("level") + _ROW_OVERHEAD_BYTES).alias("bytes"),
            )
            .collect()
        )
        return cls(
            columns=list(columns),
            levels=slots.select("feature", "level", "slot"),
            first_slots={columns[row.feature]: row.first for row in feature_stats},
            commonest_slots={
                columns[row.feature]: row.commonest for row in feature_stats
            },
            width=sum(row.levels for row in feature_stats),
            size_in_bytes=sum(row.bytes for row in feature_stats),
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_slot`` per column. Nulls are imputed with the mode; unseen values get a null slot."""
        for feature_index, name in enumerate(self.columns):
            lookup = self.levels.filter(F.col("feature") == feature_index).drop(
                "feature"
            )
            if self.size_in_bytes <= BROADCAST_BYTES:
                lookup = F.broadcast(lookup)
            slot = F.when(
                F.col(name).isNull(), self.commonest_slots.get(name)
            ).otherwise(F.col("slot"))
            joined = rows.withColumn("level", F.col(name).cast("string")).join(
                lookup, "level", "left"
            )
            rows = joined.select(*rows.columns, slot.alias(f"{name}_slot"))
        return rows


def _count_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and non-null value. Levels are strings, so ``number`` lets IDs sort numerically."""
    structs = []
    for name in columns:
        number = (
            F.col(name)
            if isinstance(rows.schema[name].dataType, IntegralType)
            else F.lit(None)
        )
        structs.append(
            F.struct(
                number.cast("long").alias("number"),
                F.col(name).cast("string").alias("level"),
            )
        )
    return (
        rows.select(F.posexplode(F.array(structs)).alias("feature", "cell"))
        .select("feature", "cell.*")
        .filter(F.col("level").isNotNull())
        .groupBy("feature", "number", "level")
        .agg(F.count("*").alias("rows"))
    )


def _frequency_sort_key() -> Column:
    return F.struct(-F.col("rows"), "number", "level")
