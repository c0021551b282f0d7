"""Skew-resistant joins and pairwise comparisons for data with hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import materialize

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 100


def get_hot_keys(
    counts_df: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return the most frequent keys from a per-key ``count`` table, capped so the result can be broadcast."""
    return (
        counts_df.filter(F.col("count") >= MIN_HOT_KEY_ROWS)
        .orderBy(F.desc("count"), key)
        .limit(max_hot_keys)
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Left-join a skewed DataFrame to a lookup table that has one row per key.

    Lookup rows for up to ``max_hot_keys`` hot keys are broadcast, so rows with those keys avoid a shuffle.
    Both inputs are read more than once, and join keys must not be null.
    """
    hot_keys = materialize(
        get_hot_keys(df.groupBy(key).count(), key, max_hot_keys).select(key)
    )
    hot_lookup_df = lookup_df.join(F.broadcast(hot_keys), key, "left_semi")
    hot_joined_df = df.join(F.broadcast(hot_keys), key, "left_semi").join(
        F.broadcast(hot_lookup_df), key, "left"
    )
    return hot_joined_df.union(
        df.join(F.broadcast(hot_keys), key, "left_anti").join(lookup_df, key, "left")
    )


def assign_tiles(
    df: DataFrame, group_key: str, part_index: Column, num_partners: Column
) -> DataFrame:
    """Assign rows to tiles so that each pair of parts within a group can be compared in a separate task.

    Each row is replicated to one ``tile`` for each of the first ``num_partners`` parts of its group. Its ``side``
    is -1 or 1, or 0 when a part is paired with itself. The result is partitioned and sorted by tile.
    """
    paired = df.withColumn("part", part_index).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile = F.xxhash64(
        group_key, F.least("part", "partner"), F.greatest("part", "partner")
    )
    side = F.signum(F.col("part") - F.col("partner")).cast("byte")
    tiled = paired.withColumns({"tile": tile, "side": side}).drop(
        group_key, "part", "partner"
    )
    return tiled.repartition("tile").sortWithinPartitions("tile")
