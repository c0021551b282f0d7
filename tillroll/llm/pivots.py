"""Exact Hamming radius search over 64-bit fingerprints using pivot filtering.

By the triangle inequality, if two fingerprints are within ``radius`` bits of each other, their distances to any
pivot differ by at most ``radius``. Pairs whose distance table rows differ by more in any coordinate are pruned,
and only the remaining candidates are verified by exact Hamming distance.

The table also provides blocking keys. Pivots come in pairs that differ only within one band of bits, so the
difference between the distances to the two pivots depends only on that band. Fingerprints within the radius
differ in at most ``radius`` bands and have equal distance differences in the rest. Each combination of all but
``radius`` bands therefore partitions the fingerprints into cells, and every matching pair shares a cell for at
least one combination.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import to_list_array, rebatch_by_key
from tillroll.llm.hot_keys import assign_tiles
from tillroll.runtime import broadcast_if_small

BITS = 64
PIVOT_PAIRS_PER_BAND = 8
# Larger cells are split into parts of about this size, and each pair of parts is compared in its own tile.
PART_SIZE = 256
# Cells are keyed on two bands, which is enough for about 40 million fingerprints. For larger inputs, bands are
# added, subject to MAX_CELLS_PER_FINGERPRINT, until uniformly distributed fingerprints would meet TARGET_CELL_SIZE.
MIN_MATCHING_BANDS = 2
TARGET_CELL_SIZE = 16
MAX_CELLS_PER_FINGERPRINT = 128


@dataclass(frozen=True)
class Pivots:
    """Reference fingerprints for distance computation, indexed by band, pivot pair and position within the pair."""

    values: np.ndarray
    radius: int

    @classmethod
    def draw(cls, num_fingerprints: int, radius: int, seed: int = 0) -> "Pivots":
        """Sample pivots sized for ``num_fingerprints``. The count and seed affect performance, not the matches."""
        if not 0 <= radius < BITS:
            raise ValueError(f"The bit distance must be from 0 to {BITS - 1}.")
        bands = radius + MIN_MATCHING_BANDS
        while (
            num_fingerprints > TARGET_CELL_SIZE * 2 ** (BITS * (bands - radius) / bands)
            and math.comb(bands + 1, radius) <= MAX_CELLS_PER_FINGERPRINT
        ):
            bands += 1
        masks = np.array(
            [
                sum(1 << bit for bit in range(band, BITS, bands))
                for band in range(bands)
            ],
            np.uint64,
        )
        base, flips = np.random.default_rng(seed).integers(
            2**BITS, size=(2, bands, PIVOT_PAIRS_PER_BAND), dtype="u8"
        )
        return cls(np.stack([base, base ^ (flips & masks[:, None])], axis=-1), radius)

    def distance_table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each fingerprint (rows) to each pivot (columns)."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self.values.ravel()
        ).view(np.int8)

    def cells(self, distances: np.ndarray) -> np.ndarray:
        """Return the cell keys for each distance table row, one per combination of matching bands."""
        pair_distances = distances.reshape(len(distances), *self.values.shape)
        deltas = (pair_distances[..., 0] - pair_distances[..., 1]).astype(np.int64)
        hash_multipliers = np.random.default_rng(0).integers(
            2**62, size=deltas.shape[1:]
        )
        band_keys = (deltas * hash_multipliers).sum(axis=2)
        band_combinations = combinations(
            range(len(self.values)), len(self.values) - self.radius
        )
        return np.column_stack(
            [
                band_keys[:, bands].sum(axis=1) + i
                for i, bands in enumerate(band_combinations)
            ]
        )


def find_links_within_radius(
    fingerprints: DataFrame, radius: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return (``node``, ``other``) links with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialised, with distinct longs in ``fingerprint``. Tasks emit spanning forests,
    so the link count for a large near-duplicate group scales with its size rather than its number of pairs.
    """
    pivots = Pivots.draw(fingerprints.count(), radius)

    @F.arrow_udf("array<long>")
    def assign_cells(values: pa.Array) -> pa.Array:
        cells = pivots.cells(pivots.distance_table(values.to_numpy()))
        return to_list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])

    def find_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            columns = (
                batch[name].to_numpy() for name in ("fingerprint", "tile", "side")
            )
            yield pa.record_batch(
                list(_find_spanning_links(pivots, *columns)), ["node", "other"]
            )

    members = fingerprints.select(
        "fingerprint", F.explode_outer(assign_cells("fingerprint")).alias("cell")
    )
    part_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / part_size).cast("int").alias("parts")
    )
    with_parts = members.join(
        broadcast_if_small(part_counts.filter("parts > 1")), "cell", "left"
    ).fillna({"parts": 1})
    tiled = assign_tiles(
        with_parts, "cell", F.pmod(F.hash("fingerprint"), "parts"), F.col("parts")
    )
    return (
        tiled.select("fingerprint", "tile", "side")
        .mapInArrow(find_tile_links, "node long, other long")
        .distinct()
    )


def _find_spanning_links(
    pivots: Pivots, fingerprints: np.ndarray, tiles: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one in its connected component within the given tiles.

    Rows in a tile are sorted by distance to the first pivot, and each scans forward until the difference in that
    distance exceeds the radius.
    """
    values, nodes = np.unique(fingerprints, return_inverse=True)
    distances = pivots.distance_table(values)
    order = np.lexsort((distances[nodes, 0], tiles))
    nodes = nodes[order]
    tiles = tiles[order]
    sides = sides[order]
    sort_keys = distances[nodes, 0]
    roots = np.arange(len(values))
    rows = np.arange(len(nodes))
    for step in range(1, len(nodes)):
        rows = rows[rows + step < len(nodes)]
        rows = rows[
            (tiles[rows + step] == tiles[rows])
            & (sort_keys[rows + step] - sort_keys[rows] <= pivots.radius)
        ]
        if not len(rows):
            break
        left, right = nodes[rows], nodes[rows + step]
        is_candidate = (sides[rows] == -sides[rows + step]) & (
            roots[left] != roots[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        passes_pivot_filter = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= pivots.radius
        )
        left = left[passes_pivot_filter]
        right = right[passes_pivot_filter]
        is_within_radius = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= pivots.radius
        )
        roots = _union_sets(roots, left[is_within_radius], right[is_within_radius])
    is_non_root = roots != np.arange(len(values))
    return values[is_non_root], values[roots[is_non_root]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of the given pairs (union-find) and return each node's root, the smallest member of its set."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
