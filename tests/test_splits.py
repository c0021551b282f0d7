"""Tests for task-local subtree training: exact split selection and the number of rows scanned."""

from collections.abc import Iterator

import numpy as np
import pytest

from tillroll.models import splits
from tillroll.models.splits import LEAF, ROOT, FeatureBins

LEVELS = FeatureBins(
    np.repeat([0, 1, 2], [40, 7, 2]),
    np.concatenate([np.arange(40.0), np.arange(7.0), np.arange(2.0)]),
)


def sample(
    num_rows: int, scale: float = 1.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate synthetic bin indices, weights and signed labels that produce many tied splits."""
    rng = np.random.default_rng(num_rows)
    features = rng.integers(0, [40, 7, 2], (num_rows, 3))
    labels = (features[:, 0] // 4 - 5) * features[:, 1] + rng.integers(-2, 3, num_rows)
    return LEVELS.of(features), rng.integers(1, 5, num_rows, np.uint8), labels * scale


def brute_force_splits(
    node_id: int, bins: np.ndarray, labels: np.ndarray, max_depth: int, min_rows: int
) -> Iterator:
    best_gain, best_split = 0.0, LEAF
    for split in np.unique(bins) if node_id < 2 ** max_depth else []:
        left_mask = bins[:, LEVELS.feature[split]] <= split
        left = labels[left_mask]
        right = labels[~left_mask]
        if min(len(left), len(right)) >= min_rows:
            gain = (left.sum() * len(right) - right.sum() * len(left)) ** 2 / (
                len(left) * len(right)
            )
            if gain > best_gain:
                best_gain = gain
                best_split = int(split)
                child_masks = [left_mask, ~left_mask]
    yield node_id, best_split, len(labels), labels.sum(), (labels**2).sum()
    for child_id, mask in enumerate(child_masks if best_gain else [], 2 * node_id):
        yield from brute_force_splits(
            child_id, bins[mask], labels[mask], max_depth, min_rows
        )


@pytest.mark.parametrize("sorted_rows", [0, 48])
@pytest.mark.parametrize(
    ("rows", "unit", "depth", "fewest"),
    [
        (0, 1.0, 9, 2),
        (1, 1.0, 9, 2),
        (90, 0.0, 9, 2),
        (400, 2.0**-30, 30, 1),
        (400, 2.0**40, 30, 14),
        (500, 1.0, 6, 2),
    ],
)
def test_splits_match_brute_force_search(
    monkeypatch, sorted_rows, rows, unit, depth, fewest
):
    monkeypatch.setattr(splits, "SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(splits, "_TILE", 300)
    bins, weights, labels = sample(rows, unit)
    subtree = LEVELS.branch(ROOT, bins, weights, labels, depth, fewest)
    sums = [
        splits.aggregate_leaf_sums(subtree["cut"], subtree[name])
        for name in ("weight", "total", "squares")
    ]
    expected = sorted(
        brute_force_splits(
            ROOT, bins.repeat(weights, axis=0), labels.repeat(weights), depth, fewest
        )
    )
    assert list(zip(subtree["cut"], *sums, strict=True)) == [
        node[1:] for node in expected
    ]


def test_histograms_do_not_rescan_rows_at_every_depth(monkeypatch):
    row_counts = []
    original_histograms = FeatureBins.histograms

    def histograms_spy(feature_bins, nodes, *columns):
        row_counts.append(len(nodes.rows))
        return original_histograms(feature_bins, nodes, *columns)

    monkeypatch.setattr(FeatureBins, "histograms", histograms_spy)
    assert len(LEVELS.branch(ROOT, *sample(2_000), 30, 2)["nodes"]) > 10
    assert sum(row_counts) < 4 * 2_000
