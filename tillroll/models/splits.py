"""Vectorised decision tree operations on one block of rows, used inside the tasks that train and score forests.

A node is identified by its ``position``: the root is 1, and the children of p are 2p and 2p + 1. A row's ``weight``
is its bootstrap sample count, and it counts as that many rows, as in Spark ML. Its packed statistics (``amounts``)
are one integer, with weight times label in the high bits and the weight in the low bits, so one pass sums both.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

ROOT, LEAF = 1, -1

# For nodes with up to this many rows, sorting is cheaper than building a mostly empty histogram.
SORTED_ROWS = 48
# Evaluate about this many candidate splits at a time, to stay within the CPU cache.
_TILE = 40_000
# Packed statistics have room for the total weight of a block or subtree, and for labels whose squares sum exactly.
_WEIGHT_BITS, _LABEL_BITS = 21, 27
# Number of tree levels to traverse before filtering out the rows that have reached a leaf.
_STEPS = 5
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(18)])


@dataclass(frozen=True)
class Nodes:
    """Row indices for a set of nodes, stored contiguously by node in ``rows``, with per-node counts in ``sizes``."""

    rows: np.ndarray
    sizes: np.ndarray

    @classmethod
    def single(cls, rows: np.ndarray) -> "Nodes":
        return cls(rows, np.array([len(rows)]))

    @cached_property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    def __getitem__(self, node_idx: np.ndarray) -> "Nodes":
        sizes = self.sizes[node_idx]
        offsets = (self.starts[node_idx] - sizes.cumsum() + sizes).repeat(sizes)
        offsets += np.arange(len(offsets))
        return Nodes(self.rows.take(offsets), sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        if len(self.rows) == 0:
            return np.zeros(len(self.sizes), values.dtype)
        return np.add.reduceat(values.take(self.rows), self.starts)

    def tiles(self, rows_per_tile: int) -> Iterator["Nodes"]:
        """Yield groups of consecutive whole nodes with about ``rows_per_tile`` rows each."""
        first_nodes = np.flatnonzero(np.diff(self.starts // rows_per_tile, prepend=-1))
        for first, end in pairwise([*first_nodes, len(self.sizes)]):
            start = self.starts[first]
            sizes = self.sizes[first:end]
            yield Nodes(self.rows[start : start + sizes.sum()], sizes)

    def divided(
        self, binned: np.ndarray, feature: np.ndarray, cuts: np.ndarray
    ) -> "Nodes":
        """Split every node that has a cut, and return all left children followed by all right children."""
        is_split = cuts != LEAF
        bin_idx = binned.take(self.rows * binned.shape[1] + feature.repeat(self.sizes))
        goes_left = bin_idx <= cuts.repeat(self.sizes)
        left_sizes = np.add.reduceat(goes_left, self.starts, dtype=int)[is_split]
        child_rows = self.rows.compress(goes_left), self.rows.compress(
            is_split.repeat(self.sizes) & ~goes_left
        )
        return Nodes(
            np.concatenate(child_rows),
            np.concatenate([left_sizes, self.sizes[is_split] - left_sizes]),
        )


@dataclass(frozen=True)
class FeatureBins:
    """One bin per distinct feature value, ordered by feature and then by ascending value.

    A ``cut`` is a split point: the highest bin of its feature that goes left. Histograms are cumulative: for each
    cut, they hold the summed packed statistics of the node's rows that go left.
    """

    feature: np.ndarray
    value: np.ndarray

    @cached_property
    def width(self) -> int:
        return int(self.feature[-1]) + 1

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each feature's first bin, followed by the total number of bins."""
        return np.searchsorted(self.feature, range(self.width + 1))

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value in a matrix with one column per feature."""
        spans = zip(pairwise(self.bounds), features.T, strict=True)
        bin_idx = [
            start + np.searchsorted(self.value[start:end], column)
            for (start, end), column in spans
        ]
        return np.column_stack(bin_idx).astype(np.min_scalar_type(len(self.value)))

    def threshold(self, cut: np.ndarray) -> np.ndarray:
        """Return the midpoint between the value of each cut and that of the next bin."""
        return (self.value[cut] + self.value[cut + 1]) / 2

    def histograms(
        self, nodes: Nodes, binned: np.ndarray, stats: np.ndarray
    ) -> np.ndarray:
        """Build a matrix with one cumulative histogram per node."""
        hist = np.zeros(len(nodes.sizes) * len(self.value), np.int64)
        offsets = np.arange(0, len(hist), len(self.value)).repeat(nodes.sizes)
        row_stats = stats.take(nodes.rows)
        for bin_idx in binned.take(nodes.rows, axis=0).T:
            np.add.at(hist, offsets + bin_idx, row_stats)
        hist = hist.reshape(-1, len(self.value))
        # Each feature's bins sum to the node total. Subtracting it from the next feature's first bin resets the cumsum.
        hist[:, self.bounds[1:-1]] -= hist[:, : self.bounds[1]].sum(
            axis=1, keepdims=True
        )
        return hist.cumsum(axis=1)

    def best_cuts(
        self, weight: np.ndarray, total: np.ndarray, rows_per_leaf: int
    ) -> np.ndarray:
        """Return for each histogram the first cut that most reduces squared error, or ``LEAF`` if none reduces it."""
        node_weight = weight[:, -1:]
        gain = total * node_weight
        denom = node_weight - weight
        gain -= weight * total[:, -1:]
        gain *= gain
        denom *= weight
        np.putmask(
            denom,
            denom
            < rows_per_leaf * np.maximum(node_weight - rows_per_leaf, rows_per_leaf),
            np.inf,
        )
        gain /= denom
        best = gain.argmax(axis=1)
        return np.where(gain[np.arange(len(best)), best] > 0, best, LEAF)

    def sorted_cuts(
        self, nodes: Nodes, binned: np.ndarray, stats: np.ndarray, rows_per_leaf: int
    ) -> np.ndarray:
        """Compute ``best_cuts`` by sorting rows, for small nodes with a weight of at least ``2 * rows_per_leaf``."""
        num_rows = len(nodes.rows)
        row_stats = stats.take(nodes.rows)
        node_idx = np.arange(len(nodes.sizes)).repeat(nodes.sizes)
        (weight, total), (weights, totals) = parts(row_stats), parts(
            np.add.reduceat(row_stats, nodes.starts)
        )
        node_weight = weights.take(node_idx)
        # Labels centred on their node's mean sum to 0 within each node, which resets the cumulative sum.
        centred = (
            (total * node_weight - weight * totals.take(node_idx)) << _WEIGHT_BITS
        ) + weight

        # Plain integers sort fastest, so pack the node, bin and row offset into one sort key, in that order.
        shift = num_rows.bit_length()
        dtype = np.promote_types(
            np.min_scalar_type(len(weights) * len(self.value) << shift), np.uint32
        )
        keys = binned.take(nodes.rows, axis=0).T.astype(dtype, order="C")
        keys <<= shift
        keys += ((node_idx * len(self.value) << shift) + np.arange(num_rows)).astype(
            dtype
        )
        keys.sort()
        left_stats = centred.take(
            (keys & ((1 << shift) - 1)).astype(int), mode="wrap"
        ).cumsum(axis=1)
        keys >>= shift

        # Only the low bits of the cumulative weight matter once the weight of the preceding nodes is subtracted.
        left_weight = left_stats.astype(np.uint16) - (
            weights.cumsum() - weights
        ).astype(np.uint16).take(node_idx)
        right_weight = node_weight.astype(np.uint16) - left_weight
        is_valid = np.minimum(left_weight, right_weight) >= rows_per_leaf
        is_valid.ravel()[:-1] &= keys.ravel()[1:] != keys.ravel()[:-1]
        valid_idx = np.flatnonzero(is_valid)
        gain = (left_stats.take(valid_idx) >> _WEIGHT_BITS).astype(float)
        gain *= gain
        gain /= np.multiply(left_weight, right_weight, dtype=np.int32).take(valid_idx)

        cut_keys = keys.take(valid_idx)
        max_gain = np.zeros(len(weights))
        cut_nodes = (cut_keys // len(self.value)).astype(int)
        best_keys = np.full(len(max_gain), np.iinfo(dtype).max, dtype)
        np.maximum.at(max_gain, cut_nodes, gain)
        best = np.flatnonzero(gain == max_gain.take(cut_nodes))
        np.minimum.at(best_keys, cut_nodes.take(best), cut_keys.take(best))
        return np.where(max_gain > 0, best_keys.astype(int) % len(self.value), LEAF)

    def branch(
        self,
        position: int,
        binned: np.ndarray,
        weight: np.ndarray,
        label: np.ndarray,
        depth: int,
        rows_per_leaf: int,
    ) -> dict[str, np.ndarray]:
        """Train the subtree rooted at ``position``, level by level, from the rows that reach it.

        Return the number of ``nodes`` per depth, each node's ``cut`` in position order, and sums for the leaves only.
        """
        (stats, scale), squares, layers = amounts(weight, label), weight * label**2, []
        positions = np.array([position])
        nodes = Nodes.single(np.arange(len(label)))
        hist_nodes, histograms = np.array([0]), self.histograms(nodes, binned, stats)
        while True:
            (weights, totals), cuts = parts(nodes.sums(stats)), np.full(
                len(positions), LEAF, np.int32
            )
            can_split = (weights >= 2 * rows_per_leaf) & (positions < 2**depth)
            for start, end in pairwise(
                [
                    *range(0, len(hist_nodes), math.ceil(_TILE / len(self.value))),
                    len(hist_nodes),
                ]
            ):
                sums = (part.astype(float) for part in parts(histograms[start:end]))
                cuts[hist_nodes[start:end]] = self.best_cuts(*sums, rows_per_leaf)
            cuts[~can_split] = LEAF
            can_split[hist_nodes] = False
            if len(small_idx := np.flatnonzero(can_split)):
                tiles = nodes[small_idx].tiles(math.ceil(_TILE / self.width))
                cuts[small_idx] = np.concatenate(
                    [
                        self.sorted_cuts(tile, binned, stats, rows_per_leaf)
                        for tile in tiles
                    ]
                )

            is_split = cuts != LEAF
            order = positions.argsort()
            leaves = order[~is_split[order]]
            layers.append(
                (
                    [len(cuts)],
                    cuts[order],
                    weights[leaves],
                    totals[leaves] * scale,
                    nodes[leaves].sums(squares),
                )
            )
            if not is_split.any():
                return dict(
                    zip(
                        ("nodes", "cut", "weight", "total", "squares"),
                        map(np.concatenate, zip(*layers)),
                    )
                )
            nodes = nodes.divided(binned, self.feature[cuts], cuts)
            positions = np.concatenate(
                [2 * positions[is_split], 2 * positions[is_split] + 1]
            )
            left = np.where(is_split, is_split.cumsum() - 1, LEAF)[hist_nodes]
            hist_nodes, histograms = self._handed_down(
                histograms, left, nodes, binned, stats
            )

    def _handed_down(
        self,
        parent_hist: np.ndarray,
        left: np.ndarray,
        nodes: Nodes,
        binned: np.ndarray,
        stats: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and histograms of large ``divided`` nodes, from each parent's histogram and ``left`` child.

        Uses histogram subtraction: only the smaller child is scanned, and its sibling is the parent minus that child.
        """
        right = left + len(nodes.sizes) // 2
        smaller, larger = np.where(
            nodes.sizes[left] <= nodes.sizes[right], [left, right], [right, left]
        )
        is_needed = (left != LEAF) & (nodes.sizes[larger] > SORTED_ROWS)
        smaller = smaller[is_needed]
        larger = larger[is_needed]
        larger_hist = parent_hist[is_needed]
        if len(larger) == 0:
            return larger, larger_hist
        smaller_hist = self.histograms(nodes[smaller], binned, stats)
        is_large = nodes.sizes[smaller] > SORTED_ROWS
        larger_hist -= smaller_hist
        return np.concatenate([larger, smaller[is_large]]), np.concatenate(
            [larger_hist, smaller_hist[is_large]]
        )


def bootstrap_weights(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap count for one tree, using SplitMix64 on the seed and the row's hash."""
    mixed = hashes.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    uniform = mixed / 2.0**64
    counts = np.zeros(len(hashes), np.uint8)
    for cdf_value in _POISSON_CDF[_POISSON_CDF < uniform.max(initial=0)]:
        counts += uniform > cdf_value
    return counts


def amounts(weight: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Return each row's packed statistics, and the fixed-point scale used to quantise the weighted label."""
    if weight.sum() >= 2**_WEIGHT_BITS:
        raise ValueError(
            f"A block or branch must have fewer than {2**_WEIGHT_BITS} drawn rows."
        )
    weighted_label = weight * label
    scale = 2.0 ** (
        math.frexp(math.sqrt((weighted_label * label).sum()))[1] - _LABEL_BITS
    )
    return ((weighted_label / scale).astype(np.int64) << _WEIGHT_BITS) + weight, scale


def parts(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack summed statistics into the ``weight`` and the weighted label ``total``."""
    return stats & (2**_WEIGHT_BITS - 1), stats >> _WEIGHT_BITS


def aggregate_leaf_sums(cuts: np.ndarray, leaf_sums: np.ndarray) -> np.ndarray:
    """Aggregate leaf sums bottom-up and return the sum for every node of a tree, in position order."""
    sums = np.zeros(len(cuts))
    internal_idx = np.flatnonzero(cuts != LEAF)
    level_ends = [0]
    sums[np.flatnonzero(cuts == LEAF)] = leaf_sums
    while level_ends[-1] < len(internal_idx):
        level_ends.append(np.searchsorted(internal_idx, 2 * level_ends[-1] + 1))
    for end, start in pairwise(reversed(level_ends)):
        child_sums = sums[2 * start + 1 : 2 * end + 1]
        sums[internal_idx[start:end]] = child_sums[::2] + child_sums[1::2]
    return sums


def get_child_indices(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right child indices for the nodes of a tree, in position order."""
    right = 2 * np.cumsum(cuts != LEAF, dtype=np.int32)
    return np.where(cuts != LEAF, right - 1, LEAF), np.where(cuts != LEAF, right, LEAF)


def find_leaf_indices(
    rows: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the leaf index for each row of a matrix, going left where its value is at most the threshold."""
    # Both children of a leaf point back to the leaf itself.
    is_leaf = left == LEAF
    children = np.column_stack([right, left]).astype(int).ravel()
    leaves = np.flatnonzero(is_leaf)
    children[2 * leaves] = children[2 * leaves + 1] = leaves
    node_idx = np.zeros(len(rows), int)
    active_rows = np.arange(len(rows))
    while len(
        active_rows := active_rows.compress(~is_leaf.take(node_idx.take(active_rows)))
    ):
        current = node_idx.take(active_rows)
        offsets = active_rows * rows.shape[1]
        for _ in range(min(_STEPS, len(left) // 2)):
            current = children.take(
                2 * current
                + (
                    rows.take(offsets + feature.take(current))
                    <= threshold.take(current)
                )
            )
        node_idx[active_rows] = current
    return node_idx


def matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def packed(columns: Mapping[str, Sequence], rows: np.ndarray | None = None) -> bytes:
    """Serialise named columns of any length and an optional matrix as compressed Arrow IPC, for cheap shuffling."""
    matrix_columns = (
        {}
        if rows is None
        else {str(index): column for index, column in enumerate(rows.T.copy())}
    )
    list_arrays = {
        name: pa.ListArray.from_arrays(
            np.int32([0, len(column)]), pa.array(np.asarray(column))
        )
        for name, column in {**columns, **matrix_columns}.items()
    }
    table = pa.table(list_arrays)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write(table)
    return sink.getvalue().to_pybytes()


def unpack_arrays(values: Iterable[pa.BinaryScalar]) -> list[np.ndarray]:
    """Deserialise and concatenate ``packed`` values. Return the named columns, followed by the matrix if present."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    table = pa.concat_tables(
        pa.ipc.open_stream(value.as_py(), options=options).read_all()
        for value in values
    )
    columns = {
        name: table[name].combine_chunks().flatten().to_numpy()
        for name in table.column_names
    }
    named_columns = [column for name, column in columns.items() if not name.isdigit()]
    matrix_columns = [column for name, column in columns.items() if name.isdigit()]
    return (
        [*named_columns, np.column_stack(matrix_columns)]
        if matrix_columns
        else named_columns
    )


# Pickle this module by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
