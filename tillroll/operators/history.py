"""Validity intervals built from a change log (a type 2 slowly changing dimension)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import PIECE, POSITION, sort_with_partition_positions


def versions(changelog_df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Return one row for each interval in which a key's values were unchanged.

    ``changelog_df`` has at most one entry per key and ``changed_at`` (null means an unbounded start). An entry
    with ``is_deleted`` is a tombstone: it closes a version without opening a new one.

    Keys may be heavily skewed, so windows run over evenly sized partitions of the sorted entries. State from
    neighbouring partitions is derived from one summary row per key and partition. Only keys that cross a
    partition boundary need it, at most two per partition, which bounds the size of the broadcasts below.
    """
    is_deleted = F.col("is_deleted")
    state = F.struct(
        is_deleted,
        *[F.when(~is_deleted, F.col(name)).alias(name) for name in value_cols]
    )
    sorted_df = sort_with_partition_positions(
        changelog_df.select(key, "changed_at", state.alias("entry")), key, "changed_at"
    )
    within_partition = Window.partitionBy(key, PIECE).orderBy(POSITION)
    across_partitions = Window.partitionBy(key).orderBy(PIECE)

    previous_state_df = (
        sorted_df.groupBy(key, PIECE)
        .agg(F.max_by("entry", POSITION).alias("last_entry"))
        .select(
            key, PIECE, F.lag("last_entry").over(across_partitions).alias("inherited")
        )
        .filter(F.col("inherited").isNotNull())
    )
    changes_df = (
        sorted_df.join(F.broadcast(previous_state_df), [key, PIECE], "left")
        .withColumn(
            "previous", F.coalesce(F.lag("entry").over(within_partition), "inherited")
        )
        .filter(~F.col("entry").eqNullSafe(F.col("previous")))
        .select(key, PIECE, POSITION, "changed_at", "entry.*")
    )

    preceding_partitions = across_partitions.rowsBetween(Window.unboundedPreceding, -1)
    boundaries_df = (
        changes_df.groupBy(key, PIECE)
        .agg(
            F.min("changed_at").alias("first_change"),
            F.count_if(~is_deleted).alias("versions"),
        )
        .withColumn("next_change", F.lead("first_change").over(across_partitions))
        .withColumn("versions_before", F.sum("versions").over(preceding_partitions))
        .dropna(how="all", subset=["next_change", "versions_before"])
    )
    version_no = F.count_if(~is_deleted).over(within_partition) + F.coalesce(
        "versions_before", F.lit(0)
    )
    return (
        changes_df.join(F.broadcast(boundaries_df), [key, PIECE], "left")
        .withColumn("version_no", version_no.cast("int"))
        .withColumn(
            "valid_to",
            F.coalesce(F.lead("changed_at").over(within_partition), "next_change"),
        )
        .filter(~is_deleted)
        .select(
            key,
            "version_no",
            *value_cols,
            F.col("changed_at").alias("valid_from"),
            "valid_to"
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
