"""Distributed training of full-depth trees, with rows shuffled by subtree.

Spark ML keeps a histogram of all bins for every node, and sends every node's split through the driver. In a
full-depth tree nearly all nodes hold only a few rows, so that overhead dominates. Here only the trunks (the upper
nodes, which are too large for one task) are split using histograms aggregated over all row blocks. The rows are
then shuffled by subtree, and each subtree is trained within one task. Trees with similar trunks are grouped, so a
row is shuffled once per group and subtree position, with a weight per tree. Both phases choose splits as Spark ML
does, and the boundary between them does not affect the resulting trees.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.specs import Forest
from tillroll.models.splits import (
    LEAF,
    ROOT,
    FeatureBins,
    Nodes,
    amounts,
    bootstrap_weights,
    get_child_indices,
    find_leaf_indices,
    matrix,
    packed,
    parts,
    unpack_arrays,
)
from tillroll.runtime import materialize, create_local_df

# A node with more sampled rows than this belongs to the trunk, where each level costs a pass over all blocks.
# The rows of the largest subtree take about 10 MB.
BRANCH_ROWS = 250_000
BLOCK_ROWS = 30_000
# Target number of sampled rows per task, summed over all trees. A task trains its subtrees sequentially.
SAMPLES_PER_TASK = 1_000_000
SUBFORESTS_PER_TASK = 4

_SUBTREE_SCHEMA = "tree int, position bigint, piece binary"

# Maps tree id -> trunk node position -> split bin.
Trunks = dict[int, dict[int, int]]


def get_feature_levels(train_df: DataFrame) -> FeatureBins:
    """Collect the distinct values of the ``features``, which are low-cardinality bins, date parts and indicators."""

    def get_distinct_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for feature, values in enumerate(map(np.unique, matrix(batch[0]).T)):
                yield pa.record_batch(
                    {"feature": np.full(len(values), feature), "value": values}
                )

    values_df = train_df.select(vector_to_array(F.col("features"))).mapInArrow(
        get_distinct_values, "feature bigint, value double"
    )
    pairs = sorted(values_df.distinct().collect())
    return FeatureBins(*map(np.array, zip(*pairs, strict=True)))


def train_trees(
    learner: Forest,
    train_df: DataFrame,
    num_rows: int,
    levels: FeatureBins,
    seeds: Sequence[int],
) -> DataFrame:
    """Train one ``tree`` per seed and return its nodes, serialised as one ``piece`` per subtree or trunk node.

    ``train_df`` holds ``num_rows`` materialised rows with ``features``, a ``label`` whose sums are exact, and a
    ``hash`` that determines bootstrap sampling. The trees do not depend on how the rows are partitioned.
    """
    spark = train_df.sparkSession
    max_depth = learner.depth
    rows_per_leaf = learner.rows_per_leaf
    cores = spark.sparkContext.defaultParallelism
    samples = _Samples.of(train_df, num_rows, levels, seeds)
    trunks = {tree: {ROOT: LEAF} for tree in range(len(seeds))}
    trunk_nodes = []

    frontier = {(tree, ROOT): num_rows for tree in trunks}
    while large_nodes := [
        node for node, num_samples in frontier.items() if num_samples > BRANCH_ROWS
    ]:
        for (
            tree,
            position,
            split_bin,
            left_weight,
            weight,
            total,
            sum_squares,
        ) in samples.split(trunks, large_nodes, rows_per_leaf).collect():
            split_bin = trunks[tree][position] = (
                split_bin if position < 2**max_depth else LEAF
            )
            node_stats = {
                "weight": np.int64([weight]),
                "total": np.array([total]),
                "squares": np.array([sum_squares]),
            }
            leaf_stats = {
                name: value[: int(split_bin == LEAF)]
                for name, value in node_stats.items()
            }
            trunk_nodes.append(
                (
                    tree,
                    position,
                    packed({"nodes": [1], "cut": np.int32([split_bin]), **leaf_stats}),
                )
            )
            del frontier[tree, position]
            for child, num_samples in enumerate(
                [left_weight, weight - left_weight] if split_bin != LEAF else [],
                2 * position,
            ):
                trunks[tree][child], frontier[tree, child] = LEAF, num_samples

    num_groups = min(
        cores
        * math.ceil(len(seeds) * min(num_rows, BRANCH_ROWS) / SAMPLES_PER_TASK / cores),
        len(seeds),
    )
    sorted_trees = sorted(trunks, key=lambda tree: sorted(trunks[tree].items()))
    tree_to_group = {
        tree: i * num_groups // len(sorted_trees) for i, tree in enumerate(sorted_trees)
    }
    sample_counts = Counter()
    shard_trees = {}
    for (tree, position), num_samples in sorted(frontier.items()):
        shard_trees.setdefault((tree_to_group[tree], position), []).append(tree)
        sample_counts[tree_to_group[tree], position] += num_samples
    # Schedule the longest tasks first, so that shorter ones fill idle cores.
    shards = [
        (*shard_key, shard_trees[shard_key])
        for shard_key, _ in sample_counts.most_common()
    ]

    def train_subtrees(shard: pa.Table) -> pa.Table:
        _, position, trees = shards[shard["share"][0].as_py()]
        label, *weights, bin_indices = unpack_arrays(shard["piece"])
        subtrees = []
        for weight in weights:
            in_bag = np.flatnonzero(weight > 0)
            sample = bin_indices.take(in_bag, axis=0), weight[in_bag], label[in_bag]
            subtrees.append(
                packed(levels.branch(position, *sample, max_depth, rows_per_leaf))
            )
        return pa.table(
            {
                "tree": np.int32(trees),
                "position": [position] * len(trees),
                "piece": subtrees,
            }
        )

    num_partitions = cores * math.ceil(len(seeds) * num_rows / SAMPLES_PER_TASK / cores)
    shards_df = samples.shared_out(trunks, shards).repartitionById(
        num_partitions, F.col("share")
    )
    return (
        shards_df.groupBy("share")
        .applyInArrow(train_subtrees, _SUBTREE_SCHEMA)
        .unionByName(create_local_df(spark, trunk_nodes, _SUBTREE_SCHEMA))
    )


def group_into_subforests(subtrees_df: DataFrame, num_subforests: int) -> DataFrame:
    """Assign the trees from ``train_trees`` to subforests round-robin, and materialise one row per ``grove``.

    ``contents`` holds the subforest's trees, each serialised as a subtree starting at the root. A tree that was
    trained as a single subtree is passed through unchanged.
    """

    def merge_subtrees(tree: pa.Table) -> bytes:
        if len(tree) == 1:
            return tree["piece"][0].as_py()
        subtrees = [unpack_arrays([payload]) for payload in tree["piece"]]
        rooted_subtrees = zip(tree["position"].to_pylist(), subtrees, strict=True)
        leftmost = np.concatenate(
            [
                (root << np.arange(len(node_counts))).repeat(node_counts)
                for root, (node_counts, *_) in rooted_subtrees
            ]
        )
        _, split_bins, *stats = map(np.concatenate, zip(*subtrees, strict=True))
        node_order = leftmost.argsort(kind="stable")
        leaf_order = leftmost.compress(split_bins == LEAF).argsort(kind="stable")
        leaf_stats = {
            name: column[leaf_order]
            for name, column in zip(("weight", "total", "squares"), stats, strict=True)
        }
        return packed(
            {
                "nodes": np.bincount(np.frexp(leftmost)[1] - 1),
                "cut": split_bins[node_order],
                **leaf_stats,
            }
        )

    def assemble_subforest(subforest: pa.Table) -> pa.Table:
        tree_ids = subforest["tree"].to_numpy()
        trees = [
            merge_subtrees(subforest.filter(tree_ids == tree_id))
            for tree_id in np.unique(tree_ids)
        ]
        return pa.table({"grove": subforest["grove"][:1], "contents": [trees]})

    cores = subtrees_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        cores * math.ceil(num_subforests / SUBFORESTS_PER_TASK / cores), num_subforests
    )
    partitioned_df = subtrees_df.withColumn(
        "grove", F.col("tree") % num_subforests
    ).repartitionById(num_partitions, F.col("grove"))
    return materialize(
        partitioned_df.groupBy("grove").applyInArrow(
            assemble_subforest, "grove int, contents array<binary>"
        )
    )


@dataclass(frozen=True)
class _Samples:
    """Row blocks from which tasks draw each tree's bootstrap sample.

    When there are few blocks, they are replicated, and each replica (``lane``) handles a subset of the trees.
    """

    blocks: DataFrame
    lanes: int
    levels: FeatureBins
    seeds: Sequence[int]

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        num_rows: int,
        levels: FeatureBins,
        seeds: Sequence[int],
    ) -> "_Samples":
        def serialize_block(block: pa.Table) -> pa.Table:
            bin_indices = levels.of(matrix(block["features"].combine_chunks()))
            # Sort similar rows together: they take the same paths through the trees and compress well.
            order = np.lexsort(bin_indices.T[::-1])
            payloads = []
            # Duplicate rows have the same hash, which can produce oversized blocks.
            for row_indices in np.array_split(
                order, math.ceil(len(order) / (2 * BLOCK_ROWS))
            ):
                payloads.append(
                    packed(
                        {
                            name: block[name].take(row_indices)
                            for name in ("hash", "label")
                        },
                        bin_indices[row_indices],
                    )
                )
            return pa.table(
                {"block": block["block"][: len(payloads)], "piece": payloads}
            )

        num_blocks = math.ceil(num_rows / BLOCK_ROWS)
        cores = train_df.sparkSession.sparkContext.defaultParallelism
        num_replicas = min(
            cores // math.gcd(num_blocks, cores) if num_blocks < cores else 1,
            len(seeds),
        )
        bucketed_df = train_df.withColumns(
            {
                "features": vector_to_array(F.col("features")),
                "block": F.pmod("hash", num_blocks),
            }
        )
        blocks_df = bucketed_df.groupBy("block").applyInArrow(
            serialize_block, "block bigint, piece binary"
        )
        replicated_df = blocks_df.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        partition_id = (F.col("block") * num_replicas + F.col("lane")).cast("int")
        return cls(
            materialize(
                replicated_df.repartitionById(num_blocks * num_replicas, partition_id)
            ),
            num_replicas,
            levels,
            seeds,
        )

    def shared_out(
        self, trunks: Trunks, shards: Sequence[tuple[int, int, list[int]]]
    ) -> DataFrame:
        """Return, per block and shard, the sampled rows that reach the shard's node in any of its trees.

        Each shard is a (group id, node position, tree ids) tuple. The ``share`` column holds its index.
        """
        num_replicas = self.lanes
        route_rows = self._router(trunks)
        shards_by_group = {}
        for shard_id, (group_id, position, trees) in enumerate(shards):
            shards_by_group.setdefault(group_id, []).append((shard_id, position, trees))

        def shard_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for replica, block in (
                pair
                for batch in batches
                for pair in zip(batch["lane"].to_pylist(), batch["piece"])
            ):
                hashes, label, bin_indices = unpack_arrays([block])
                for group_shards in list(shards_by_group.values())[
                    replica::num_replicas
                ]:
                    group_trees = {
                        tree for _, _, trees in group_shards for tree in trees
                    }
                    routes = {
                        tree: route_rows(tree, hashes, bin_indices)
                        for tree in group_trees
                    }
                    for shard_id, position, trees in group_shards:
                        weights = [
                            weight * (node_positions == position)
                            for weight, node_positions in map(routes.get, trees)
                        ]
                        row_indices = np.flatnonzero(np.any(weights, axis=0))
                        # A tree with an empty bootstrap sample still needs a root node.
                        if len(row_indices) or position == ROOT:
                            columns = {
                                f"tree_{tree}": weight[row_indices]
                                for tree, weight in zip(trees, weights)
                            }
                            payload = packed(
                                {"label": label[row_indices], **columns},
                                bin_indices.take(row_indices, axis=0),
                            )
                            yield pa.record_batch(
                                {"share": np.int32([shard_id]), "piece": [payload]}
                            )

        return self.blocks.mapInArrow(shard_blocks, "share int, piece binary")

    def split(
        self, trunks: Trunks, large_nodes: Sequence[tuple[int, int]], rows_per_leaf: int
    ) -> DataFrame:
        """Return the best split (``cut``), ``left`` child weight and label statistics of each (tree, position) node."""
        num_replicas = self.lanes
        levels = self.levels
        route_rows = self._router(trunks)
        positions_by_tree = {}
        for tree, position in large_nodes:
            positions_by_tree.setdefault(tree, []).append(position)

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for replica, block in (
                pair
                for batch in batches
                for pair in zip(batch["lane"].to_pylist(), batch["piece"])
            ):
                hashes, label, bin_indices = unpack_arrays([block])
                for tree in sorted(positions_by_tree)[replica::num_replicas]:
                    weight, node_positions = route_rows(tree, hashes, bin_indices)
                    (row_stats, scale), weighted_squares = (
                        amounts(weight, label),
                        weight * label**2,
                    )
                    for position in positions_by_tree[tree]:
                        node = Nodes.single(
                            np.flatnonzero((node_positions == position) & (weight > 0))
                        )
                        left_weight, total = parts(
                            levels.histograms(node, bin_indices, row_stats)[0]
                        )
                        payload = packed(
                            {
                                "weight": left_weight * 1.0,
                                "total": total * scale,
                                "squares": node.sums(weighted_squares),
                            }
                        )
                        yield pa.record_batch(
                            {
                                "tree": np.int32([tree]),
                                "position": [position],
                                "piece": [payload],
                            }
                        )

        def find_best_split(histograms: pa.Table) -> pa.Table:
            weight, total, sum_squares = (
                column.reshape(len(histograms), -1).sum(axis=0)
                for column in unpack_arrays(histograms["piece"])
            )
            split_bin = levels.best_cuts(weight[None], total[None], rows_per_leaf)
            node_stats = {
                "left": weight[split_bin],
                "weight": weight[-1:],
                "total": total[-1:],
                "squares": sum_squares,
            }
            return pa.table(
                {
                    "tree": histograms["tree"][:1],
                    "position": histograms["position"][:1],
                    "cut": split_bin,
                    **node_stats,
                }
            )

        schema = "tree int, position bigint, cut bigint, left double, weight double, total double, squares double"
        return (
            self.blocks.mapInArrow(compute_histograms, _SUBTREE_SCHEMA)
            .groupBy("tree", "position")
            .applyInArrow(find_best_split, schema)
        )

    def _router(
        self, trunks: Trunks
    ) -> Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that tasks call per tree and block to get each row's bootstrap weight and trunk leaf."""
        bin_features = self.levels.feature
        seeds = self.seeds
        trunk_arrays = {
            tree: np.array(sorted(trunk.items())).T for tree, trunk in trunks.items()
        }

        def route_rows(
            tree: int, hashes: np.ndarray, bin_indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            positions, split_bins = trunk_arrays[tree]
            return (
                bootstrap_weights(hashes, seeds[tree]),
                positions[
                    find_leaf_indices(
                        bin_indices,
                        bin_features[split_bins],
                        split_bins,
                        *get_child_indices(split_bins),
                    )
                ],
            )

        return route_rows
