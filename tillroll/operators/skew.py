"""Skew-aware partitioning and joins."""

import math
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBED_SHARE = 0.001
# A key sampled fewer times than this has at most a few thousand rows, too few to overload a task.
MIN_SAMPLE_COUNT = 5
# This many narrow rows use a few hundred megabytes in a task that groups, sorts and joins them.
ROWS_PER_PARTITION = 400_000

_KEY_SAMPLE_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Check whether a single key value would fill at least half of an average shuffle partition.

    Reads only the key column, once per DataFrame, and estimates frequencies from a 0.1% sample. The result
    is used to choose between equivalent plans, so a bad estimate affects performance but not correctness.
    """
    max_key_count, sample_size = _sample_key_frequency(df, key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sample_size is not None and max_key_count >= max(
        MIN_SAMPLE_COUNT, sample_size / num_partitions / 2
    )


def estimate_shuffle_partitions(key: str, *dfs: DataFrame) -> int | None:
    """Estimate the partition count for shuffling DataFrames by a key, or None to leave small inputs to Spark.

    Adaptive query execution sizes partitions by compressed bytes, but narrow rows use about 20 times that
    in a task's hash tables and sorts. This uses row counts instead, from the same sample as ``has_hot_key``.
    """
    num_rows = max(_sample_key_frequency(df, key)[1] or 0 for df in dfs) / PROBED_SHARE
    if num_rows <= ROWS_PER_PARTITION:
        return None
    return max(
        math.ceil(num_rows / ROWS_PER_PARTITION),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def repartition_unless_skewed(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by a key so that downstream aggregations, windows and joins on it need no further shuffle.

    With a hot key, the input is returned unchanged. Each later grouping then pre-aggregates before its own shuffle.
    """
    if has_hot_key(df, key):
        return df
    num_partitions = num_partitions or estimate_shuffle_partitions(key, df)
    return (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )


def join_on_nullable_key(
    df: DataFrame, dimension: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Left-join on a frequently null key, salting the nulls with a hash of ``salt_column`` to avoid skew."""
    lookup = dimension.withColumnRenamed(key, "_member")
    salted_key = F.coalesce(key, F.xxhash64(salt_column))
    return df.join(
        lookup, (salted_key == F.col("_member")) & F.col(key).isNotNull(), "left"
    ).drop("_member")


def _sample_key_frequency(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    """Return the most frequent key's sample count and the sample size. Both are None for an empty sample."""
    cached_stats = _KEY_SAMPLE_CACHE.setdefault(df, {})
    if key not in cached_stats:
        key_counts = (
            df.select(key).sample(fraction=PROBED_SHARE, seed=0).groupBy(key).count()
        )
        cached_stats[key] = key_counts.agg(F.max("count"), F.sum("count")).first()
    return cached_stats[key]
