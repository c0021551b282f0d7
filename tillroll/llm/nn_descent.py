"""Approximate nearest-neighbour graphs via NN-descent (Dong et al., 2011), which explores neighbours of neighbours.

``points`` must be materialised, with a unique long ``id`` and a ``vector`` that can be normalised. An edge
has ``id``, ``other`` and their ``cosine`` similarity; a link is an edge at or above the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import to_list_array, run_bounds, rebatch_by_key
from tillroll.llm.hot_keys import skew_join
from tillroll.llm.vectors import group_by_dimension, to_unit_matrix
from tillroll.runtime import materialize

_EDGE_SCHEMA = "id long, other long, cosine double"
_CODE_BITS = 48
_MIN_ROWS_PER_TASK = 4_096


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building the neighbour graph.

    A neighbour list starts with capacity ``neighbours`` and doubles whenever links fill it. A vector with
    ``most_neighbours`` links is saturated: its search stops, and its links must be counted separately.
    The descent converges when an iteration finds no more new links than ``tolerance`` times the number of
    known links of unsaturated vectors.
    """

    threshold: float = 0.95
    neighbours: int = 8
    most_neighbours: int = 64
    leaf_size: int = 64
    tolerance: float = 0.001

    @property
    def is_link(self) -> Column:
        return F.col("cosine") >= self.threshold

    def trees(self, num_points: int) -> int:
        """Estimate the number of random projection trees needed for 99% of pairs at the threshold to share a leaf."""
        p_same_side = 1 - math.acos(self.threshold) / math.pi
        p_same_leaf = p_same_side ** math.log2(max(num_points / self.leaf_size, 2))
        return max(math.ceil(math.log(0.01) / math.log1p(-min(p_same_leaf, 0.7))), 1)


@dataclass(frozen=True)
class NeighbourGraph:
    """Per-point ``neighbours`` lists with their ``capacity``, plus all links found so far, in both directions."""

    descent: NNDescentConfig
    points: DataFrame
    lists: DataFrame
    links: DataFrame

    @classmethod
    def seeded(
        cls, config: NNDescentConfig, points: DataFrame, seed: int = 0
    ) -> "NeighbourGraph":
        """Build the initial graph from each point's nearest neighbours within its random projection tree leaves."""
        edges = _seed_edges(config, points, seed)
        neighbour_lists = _build_neighbour_lists(
            config, edges.withColumn("fresh", F.lit(True))
        )
        return cls(config, points, neighbour_lists, edges.filter(config.is_link))

    def reseeded(self, seed: int) -> "NeighbourGraph":
        return self._with_edges(_seed_edges(self.descent, self.points, seed))

    def refined(self) -> "NeighbourGraph":
        """Run local joins until the number of new links is within tolerance, and return the resulting graph."""
        graph = self
        while True:
            edges = materialize(_run_local_joins(graph))
            num_new_links = edges.filter(self.descent.is_link).count()
            if not num_new_links:
                return graph
            graph = graph._with_edges(edges)
            unsaturated = graph.lists.filter(
                F.col("links") < self.descent.most_neighbours
            )
            if num_new_links <= self.descent.tolerance * (
                unsaturated.agg(F.sum("links")).first()[0] or 0
            ):
                return graph

    def crowded(self) -> DataFrame:
        """Return the ``id`` of each point whose neighbour list is saturated with links at maximum capacity."""
        return self.lists.filter(F.col("links") >= self.descent.most_neighbours).select(
            "id"
        )

    def _with_edges(self, edges: DataFrame) -> "NeighbourGraph":
        existing = self.lists.select("id", F.inline("neighbours")).withColumn(
            "fresh", F.lit(False)
        )
        lists = _build_neighbour_lists(
            self.descent, existing.unionByName(edges.withColumn("fresh", F.lit(True)))
        )
        return NeighbourGraph(
            self.descent,
            self.points,
            lists,
            self.links.union(edges.filter(self.descent.is_link)),
        )


def _build_neighbour_lists(config: NNDescentConfig, edges: DataFrame) -> DataFrame:
    """Build each point's neighbour list, doubling its capacity until it exceeds the link count or hits the limit."""
    deduplicated = edges.groupBy("id", "other").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    lists = (
        _top_n_per_key(
            deduplicated, "id", config.most_neighbours, F.desc("cosine"), "other"
        )
        .groupBy("id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("cosine", "other", "fresh")), asc=False
            ).alias("neighbours"),
            F.count_if(config.is_link).alias("links"),
        )
    )
    doublings = F.greatest(
        F.ceil(F.log2((F.col("links") + 0.5) / config.neighbours)), F.lit(0)
    )
    capacity = F.least(
        config.neighbours * F.pow(2, doublings), F.lit(config.most_neighbours)
    ).cast("int")
    return materialize(
        lists.withColumns(
            {"capacity": capacity, "neighbours": F.slice("neighbours", 1, capacity)}
        )
    )


def _top_n_per_key(
    df: DataFrame, key: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows for each key.

    Spark also applies the limit before the shuffle, so a hot key never sends all its rows to one task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= n).drop("rank")


def _seed_edges(config: NNDescentConfig, points: DataFrame, seed: int) -> DataFrame:
    """Sort the points by their path through each tree, and compare them in overlapping fixed-size leaves.

    Range partitioning spreads even identical vectors across tasks, and leaf size is independent of local density.
    """
    num_points = points.count()
    stride = config.leaf_size // 2
    num_trees = config.trees(num_points)

    @F.arrow_udf("array<long>")
    def compute_tree_paths(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), num_trees), np.int64)
        for indices, unit_vecs in group_by_dimension(vectors):
            for tree in range(num_trees):
                hyperplanes = np.random.default_rng([seed, tree]).normal(
                    size=(unit_vecs.shape[1], _CODE_BITS)
                )
                codes[indices, tree] = (unit_vecs @ hyperplanes > 0) @ (
                    1 << np.arange(_CODE_BITS)
                )
        return to_list_array(codes.ravel(), np.arange(len(codes) + 1) * num_trees)

    def find_leaf_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            rows = pa.concat_batches([*overlap, batch])
            overlap, edges = [rows[-stride:]], []
            for run_start, run_end in pairwise(run_bounds(rows["run"].to_numpy())):
                ids = rows["id"][run_start:run_end].to_numpy()
                unit_vecs = to_unit_matrix(rows["vector"][run_start:run_end])
                for start in range(0, max(len(ids) - stride, 1), stride):
                    leaf = slice(start, start + config.leaf_size)
                    is_candidate = ids[leaf, None] != ids[leaf]
                    edges.append(
                        _select_top_edges(
                            ids[leaf],
                            unit_vecs[leaf] @ unit_vecs[leaf].T,
                            is_candidate,
                            2,
                            config.threshold,
                        )
                    )
            yield from _edge_batches(edges, config.threshold)

    with_paths = points.select(
        "id",
        "vector",
        F.posexplode_outer(compute_tree_paths("vector")).alias("tree", "path"),
    )
    with_runs = with_paths.withColumn(
        "run", F.size("vector").cast("long") * num_trees + F.col("tree")
    )
    max_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = "run", "path", F.xxhash64("id", "tree", F.lit(seed))
    ordered = with_runs.repartitionByRange(
        min(max_partitions, num_points * num_trees // _MIN_ROWS_PER_TASK + 1), *order
    )
    return materialize(
        ordered.sortWithinPartitions(*order)
        .select("run", "id", "vector")
        .mapInArrow(find_leaf_edges, _EDGE_SCHEMA)
    )


def _build_neighbourhoods(graph: NeighbourGraph) -> DataFrame:
    """Return (``centre``, ``id``) rows pairing each point with itself, its neighbours and its top reverse neighbours.

    Neighbourhoods without a ``fresh`` edge have already been joined and are skipped.
    """
    max_neighbours = graph.descent.most_neighbours
    unsaturated_edges = graph.lists.filter(F.col("links") < max_neighbours).select(
        "id", F.inline("neighbours")
    )
    nearest = _top_n_per_key(
        unsaturated_edges,
        "other",
        max_neighbours,
        F.desc("fresh"),
        F.desc("cosine"),
        "id",
    )
    reverse_lists = nearest.groupBy("other").agg(
        F.collect_list("id").alias("admirers"), F.max("fresh").alias("fresh")
    )
    joined = graph.lists.join(reverse_lists, F.col("id") == F.col("other"), "left")
    changed = joined.filter(F.col("fresh") | F.array_contains("neighbours.fresh", True))
    members = F.array_union(
        F.array_append("neighbours.other", F.col("id")),
        F.coalesce("admirers", F.array()),
    )
    return changed.select(F.col("id").alias("centre"), F.explode(members).alias("id"))


def _run_local_joins(graph: NeighbourGraph) -> DataFrame:
    """Compare the members of each neighbourhood, and propose edges that would improve a member's neighbour list."""
    config = graph.descent

    def join_neighbourhoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "centre"):
            for indices, unit_vecs in group_by_dimension(batch["vector"]):
                members = batch.drop_columns("vector").take(indices)
                yield from _edge_batches(
                    list(_propose_edges(config, members, unit_vecs)), config.threshold
                )

    cosine_cutoff = (
        F.when(F.col("links") >= config.most_neighbours, float("inf"))
        .when(
            F.size("neighbours") >= F.col("capacity"), F.array_min("neighbours.cosine")
        )
        .otherwise(float("-inf"))
    )
    known_ids = F.array_append(F.coalesce("neighbours.other", F.array()), F.col("id"))
    with_lists = graph.points.join(graph.lists, "id", "left")
    states = materialize(
        with_lists.select(
            "id", "vector", cosine_cutoff.alias("to_beat"), known_ids.alias("known")
        )
    )
    members = skew_join(materialize(_build_neighbourhoods(graph)), states, "id")
    return (
        members.repartition("centre")
        .sortWithinPartitions("centre", "id")
        .mapInArrow(join_neighbourhoods, _EDGE_SCHEMA)
    )


def _propose_edges(
    config: NNDescentConfig, members: pa.RecordBatch, unit_vecs: np.ndarray
) -> Iterator[tuple]:
    ids = members["id"].to_numpy()
    cosine_cutoffs = members["to_beat"].to_numpy()
    known_ids = members["known"].values.to_numpy()
    offsets = members["known"].offsets.to_numpy()
    parent_indices = np.repeat(np.arange(len(ids)), np.diff(offsets))
    for start, end in pairwise(run_bounds(members["centre"].to_numpy())):
        member_slice = slice(start, end)
        known_slice = slice(offsets[start], offsets[end])
        cosines = unit_vecs[member_slice] @ unit_vecs[member_slice].T
        is_candidate = cosines > cosine_cutoffs[member_slice, None]
        columns = ids[member_slice].searchsorted(known_ids[known_slice]) % (end - start)
        is_member = ids[member_slice][columns] == known_ids[known_slice]
        is_candidate[
            parent_indices[known_slice][is_member] - start, columns[is_member]
        ] = False
        if is_candidate.any():
            yield _select_top_edges(
                ids[member_slice],
                cosines,
                is_candidate,
                config.neighbours,
                config.threshold,
            )


def _select_top_edges(
    ids: np.ndarray,
    cosines: np.ndarray,
    is_candidate: np.ndarray,
    n: int,
    threshold: float,
) -> tuple:
    """Select the top ``n`` candidate edges for each row.

    Links rank first, in random order, so that a tight cluster does not link only to its own members.
    """
    if is_candidate.sum(axis=1).max() > n:
        random_scores = np.random.default_rng(ids[:2].view(np.uint64)).random(
            cosines.shape
        )
        priority = np.where(
            is_candidate,
            np.where(cosines >= threshold, 2 + random_scores, cosines),
            -np.inf,
        )
        is_top_n = np.zeros_like(is_candidate)
        np.put_along_axis(
            is_top_n, priority.argpartition(-n, axis=1)[:, -n:], True, axis=1
        )
        is_candidate = is_candidate & is_top_n
    rows, columns = is_candidate.nonzero()
    return ids[rows], ids[columns], cosines[rows, columns]


def _edge_batches(edges: list[tuple], threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield a batch of the proposed edges, then a batch of reverse edges for those that are links."""
    if edges:
        ids, other_ids, cosines = map(np.concatenate, zip(*edges, strict=True))
        is_link = cosines >= threshold
        yield pa.record_batch([ids, other_ids, cosines], ["id", "other", "cosine"])
        yield pa.record_batch(
            [other_ids[is_link], ids[is_link], cosines[is_link]],
            ["id", "other", "cosine"],
        )
