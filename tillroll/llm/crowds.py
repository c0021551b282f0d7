"""Exact link counts for dense clusters of vectors that have too many links to enumerate."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import run_bounds, rebatch_by_key
from tillroll.llm.hot_keys import assign_tiles, skew_join
from tillroll.llm.vectors import dot, is_valid_vector, to_unit_matrix, unit_vector
from tillroll.runtime import materialize, union_by_name

PART_SIZE = 1_024


def count_intra_cluster_links(
    members: DataFrame, threshold: float, part_size: int = PART_SIZE
) -> DataFrame:
    """Return partial ``links`` counts that sum, per ``id``, to the vector's link count within its cluster.

    ``members`` must be materialized and have ``id``, ``vector`` and ``root`` (the cluster id). Core members lie
    within half the threshold angle of the centroid, so they are all linked without comparison and a tight cluster
    takes linear time. Non-core (``rim``) members are compared with all members, tile by tile.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
                tile = batch[start:end]
                sides = tile["side"].to_numpy()
                unit_vectors = to_unit_matrix(tile["vector"])
                adjacency = (
                    unit_vectors[sides <= 0] @ unit_vectors[sides >= 0].T >= threshold
                )
                if not sides.any():
                    np.fill_diagonal(adjacency, False)
                counts = np.zeros(len(tile), np.int64)
                counts[sides >= 0], counts[sides <= 0] = adjacency.sum(
                    axis=0
                ), adjacency.sum(axis=1)
                yield pa.record_batch([tile["id"], counts], ["id", "links"])

    flagged = _with_core_flag(members, threshold)
    sizes = flagged.groupBy("root").agg(
        F.count_if("in_core").alias("core"), F.count_if(~F.col("in_core")).alias("rim")
    )
    with_sizes = skew_join(flagged, sizes, "root")
    rim_parts, core_parts = (
        F.ceil(F.col(name) / part_size).cast("int") for name in ("rim", "core")
    )
    in_core, id_hash = F.col("in_core"), F.hash("id")
    part = F.when(in_core, rim_parts + F.pmod(id_hash, core_parts)).otherwise(
        F.pmod(id_hash, rim_parts)
    )
    tiled = assign_tiles(
        with_sizes.filter("rim > 0"),
        "root",
        part,
        rim_parts + F.when(in_core, 0).otherwise(core_parts),
    )
    partial_counts = tiled.select("tile", "side", "id", "vector").mapInArrow(
        count_links, "id long, links long"
    )
    return partial_counts.union(
        with_sizes.filter(in_core).select("id", F.col("core") - 1)
    )


def count_external_links(
    members: DataFrame, points: DataFrame, threshold: float, part_size: int = PART_SIZE
) -> DataFrame:
    """Count links that cross a cluster boundary at both endpoints, returning ``id``, ``links`` and ``root``.

    Each ``id`` is connected to the cluster identified by ``root``. ``points`` holds the ``id`` and ``vector`` of
    all vectors. Each cluster is compared, tile by tile, with the points close enough to link to it.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster, candidates in _iter_tile_sides(batches):
            adjacency = (
                to_unit_matrix(cluster["vector"])
                @ to_unit_matrix(candidates["vector"]).T
                >= threshold
            )
            for rows, counts in (
                (cluster, adjacency.sum(axis=1)),
                (candidates, adjacency.sum(axis=0)),
            ):
                yield pa.record_batch(
                    [rows["id"], counts, rows["root"]], ["id", "links", "root"]
                ).filter(counts > 0)

    tiled = _tile_cross_join(
        members,
        _find_candidates_in_radius(members, points, threshold, part_size),
        "root",
        part_size,
    )
    partial_counts = tiled.mapInArrow(count_links, "id long, links long, root long")
    return materialize(
        partial_counts.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )


def _find_candidates_in_radius(
    members: DataFrame, points: DataFrame, threshold: float, part_size: int
) -> DataFrame:
    """For each cluster ``root``, find non-members within its radius plus the threshold angle of its centroid.

    To compare each pair of clusters only once, members are candidates only for clusters with a smaller root.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for centroids, tile_points in _iter_tile_sides(batches):
            in_radius = (
                to_unit_matrix(tile_points["vector"])
                @ to_unit_matrix(centroids["vector"]).T
                >= centroids["least"].to_numpy()
            )
            point_roots = (
                tile_points["root"].fill_null(np.iinfo(np.int64).max).to_numpy()
            )
            point_indices, centroid_indices = (
                in_radius & (point_roots[:, None] > centroids["id"].to_numpy())
            ).nonzero()
            for start in range(0, len(point_indices), part_size):
                block = slice(start, start + part_size)
                candidates = tile_points.take(point_indices[block])
                roots = centroids["id"].take(centroid_indices[block])
                yield pa.record_batch(
                    [roots, candidates["id"], candidates["vector"]],
                    ["root", "id", "vector"],
                )

    centroids = _compute_centroids(members)
    similarities = skew_join(members, centroids, "root").withColumn(
        "cosine", dot(unit_vector("vector"), "centre")
    )
    radius = F.acos(F.greatest(F.least(F.min("cosine"), F.lit(1.0)), F.lit(-1.0)))
    # Allow a tolerance for floating-point error, which acos amplifies.
    min_cosine = F.cos(F.least(radius + math.acos(threshold), F.lit(math.pi))) - 1e-6
    bounds = (
        similarities.groupBy("root")
        .agg(min_cosine.alias("least"))
        .join(centroids, "root")
    )
    search_regions = materialize(
        bounds.select(
            F.col("root").alias("id"), F.col("centre").alias("vector"), "least"
        )
    )
    points_with_root = points.join(members.select("id", "root"), "id", "left")
    sides = (
        side.withColumn("dimension", F.size("vector"))
        for side in (search_regions, points_with_root)
    )
    tiled = _tile_cross_join(*sides, "dimension", part_size)
    return materialize(
        tiled.mapInArrow(find_candidates, "root long, id long, vector array<double>")
    )


def _tile_cross_join(
    left: DataFrame, right: DataFrame, join_key: str, part_size: int
) -> DataFrame:
    """Partition both inputs into bounded tiles so each left/right pair sharing ``join_key`` is in exactly one tile."""
    is_left = F.col("is_left")

    def select_by_side(left_col: str, right_col: str) -> Column:
        return F.when(is_left, F.col(left_col)).otherwise(F.col(right_col))

    combined = union_by_name(
        [
            left.withColumn("is_left", F.lit(True)),
            right.withColumn("is_left", F.lit(False)),
        ]
    )
    part_counts = (
        F.ceil(F.count_if(side) / part_size).cast("int") for side in (is_left, ~is_left)
    )
    sizes = materialize(
        combined.groupBy(join_key)
        .agg(*part_counts)
        .toDF(join_key, "left_parts", "right_parts")
    )
    replicated = (
        skew_join(combined, sizes, join_key)
        .filter("left_parts > 0 AND right_parts > 0")
        .withColumn(
            "part", F.pmod(F.hash("id"), select_by_side("left_parts", "right_parts"))
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(F.lit(0), select_by_side("right_parts", "left_parts") - 1)
            ),
        )
    )
    tile_id = F.xxhash64(
        join_key, select_by_side("part", "partner"), select_by_side("partner", "part")
    )
    return (
        replicated.select(tile_id.alias("tile"), *combined.columns)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _iter_tile_sides(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the left and right rows of each tile produced by ``_tile_cross_join``."""
    for batch in rebatch_by_key(batches, "tile"):
        for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
            tile = batch[start:end]
            yield tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each cluster's unit-length centroid as ``centre``, using an arbitrary direction if the mean is zero."""
    normalised = members.withColumn("unit", unit_vector("vector"))
    sums = (
        normalised.select("root", F.posexplode("unit"))
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = sums.groupBy("root").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total"))).total.alias("total")
    )
    direction = F.when(is_valid_vector("total"), F.col("total")).otherwise(
        F.array_repeat(F.lit(1.0), F.size("total"))
    )
    return materialize(
        totals.withColumn("total", direction).select(
            "root", unit_vector("total").alias("centre")
        )
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    normalised = members.withColumn("unit", unit_vector("vector"))
    centroids = _compute_centroids(members)
    # Compare against the cosine of half the threshold angle, with a margin for floating-point error.
    in_core = (
        dot("unit", "centre") >= math.sqrt((1 + threshold) / 2) + 1e-9
    ).eqNullSafe(True)
    return materialize(
        skew_join(normalised, centroids, "root").select(
            "root", "id", "vector", in_core.alias("in_core")
        )
    )
