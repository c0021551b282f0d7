"""Tests for split optimality and execution cost of forests whose subtrees are trained in Spark tasks."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.comparing import rows_of
from tests.growth import capture_stages
from tillroll.models import branches, groves
from tillroll.models.groves import Grove, fit_groves, save_groves, with_prediction
from tillroll.models.specs import SEED, STORE_OUTLOOK, BranchedForest
from tillroll.models.splits import bootstrap_weights
from tillroll.runtime import materialize, get_shared_folder, create_local_df

ROWS = 300
FOREST = BranchedForest(trees=4)


@pytest.fixture(scope="module")
def examples(spark):
    """Generate synthetic training rows with three low-cardinality features and a noisy label."""
    rng = np.random.default_rng(0)
    features = rng.integers(0, [40, 7, 2], (ROWS, 3)).astype(float)
    labels = (
        features[:, 0] ** 2
        + 90 * features[:, 1] * features[:, 2]
        + rng.integers(-300, 300, ROWS)
    )
    rows = list(zip(range(ROWS), features.tolist(), labels.tolist(), strict=True))
    raw_df = create_local_df(
        spark, rows, "id bigint, numbers array<double>, label double"
    ).coalesce(1)
    return materialize(
        raw_df.withColumns(
            {"features": array_to_vector(F.col("numbers")), "hash": F.xxhash64("id")}
        )
    )


@pytest.fixture(autouse=True)
def two_trees_per_grove(monkeypatch):
    monkeypatch.setattr(groves, "LARGEST_GROVE", 2 * ROWS)


def predicted(model, examples) -> list[float]:
    return [
        prediction
        for _, prediction in rows_of(
            with_prediction(model, examples), "id", "prediction"
        )
    ]


def brute_force_predict(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    best_gain, best_split = 0.0, None
    for column, values in enumerate(features.T):
        for threshold in np.unique(values):
            left = labels[values <= threshold]
            right = labels[values > threshold]
            if min(len(left), len(right)) >= FOREST.rows_per_leaf:
                gain = (left.sum() * len(right) - right.sum() * len(left)) ** 2 / (
                    len(left) * len(right)
                )
                if gain > best_gain:
                    best_gain = gain
                    best_split = (
                        values <= threshold,
                        test_features[:, column] <= threshold,
                    )
    predictions = np.full(len(test_features), labels.mean())
    for train_mask, test_mask in (
        [best_split, (~best_split[0], ~best_split[1])] if best_split else []
    ):
        predictions[test_mask] = brute_force_predict(
            features[train_mask], labels[train_mask], test_features[test_mask]
        )
    return predictions


def list_model_dirs(spark) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("tillroll-*"))


@pytest.mark.parametrize("rows_per_task", [ROWS, 100])
def test_forest_matches_brute_force_regardless_of_partitioning(
    examples, monkeypatch, rows_per_task
):
    monkeypatch.setattr(branches, "BRANCH_ROWS", rows_per_task)
    monkeypatch.setattr(branches, "BLOCK_ROWS", rows_per_task)
    rows = examples.orderBy("id").select("numbers", "label", "hash").collect()
    features, labels, hashes = map(np.array, zip(*rows, strict=True))
    samples = [
        np.repeat(range(ROWS), bootstrap_weights(hashes, SEED + tree))
        for tree in range(FOREST.trees)
    ]
    tree_predictions = [
        brute_force_predict(features[indices], labels[indices], features)
        for indices in samples
    ]
    assert predicted(fit_groves(FOREST, examples, ROWS), examples) == pytest.approx(
        np.mean(tree_predictions, axis=0)
    )


def test_fit_and_predict_write_no_model_files(spark, examples):
    dirs_before = list_model_dirs(spark)
    assert len(predicted(fit_groves(FOREST, examples, ROWS), examples)) == ROWS
    assert list_model_dirs(spark) == dirs_before


def test_forest_is_written_once_and_reloads_with_same_predictions(spark, examples, out):
    dirs_before = list_model_dirs(spark)
    model = fit_groves(FOREST, examples, ROWS)
    assert save_groves(spark, model, out) == [2, 2]
    assert list_model_dirs(spark) == dirs_before
    assert sorted(path.name for path in Path(out).iterdir()) == ["0", "1"]
    assert predicted([Grove(2, f"{out}/{i}") for i in range(2)], examples) == predicted(
        model, examples
    )


def test_spark_ml_loads_saved_subforest_with_same_predictions(spark, examples, out):
    model = fit_groves(replace(FOREST, trees=2), examples, ROWS)
    (num_trees,) = save_groves(spark, model, out)
    assert predicted([Grove(num_trees, f"{out}/0")], examples) == predicted(
        model, examples
    )


def test_store_outlook_stage_count_is_independent_of_tree_count(spark, examples):
    def count_stages(num_trees: int) -> int:
        return len(
            capture_stages(
                spark,
                lambda: fit_groves(
                    replace(STORE_OUTLOOK.learner, trees=num_trees), examples, ROWS
                ),
            )
        )

    assert count_stages(12) == count_stages(4)


def test_skips_distributed_split_stages_when_rows_fit_in_one_task(spark):
    def count_stages(num_rows: int) -> int:
        features = array_to_vector(F.array(F.col("id") % 9 * 1.0)).alias("features")
        train_df = spark.range(num_rows).select(
            features, F.expr("id % 9 * 1D AS label"), F.xxhash64("id").alias("hash")
        )
        return len(
            capture_stages(
                spark, lambda: fit_groves(replace(FOREST, trees=2), train_df, num_rows)
            )
        )

    assert count_stages(150_000) == count_stages(40_000)


def test_tree_trained_in_one_task_is_not_reserialised(examples):
    subtrees_df = materialize(
        branches.train_trees(
            FOREST, examples, ROWS, branches.get_feature_levels(examples), [SEED]
        )
    )
    assert branches.group_into_subforests(subtrees_df, 1).first().contents == [
        subtrees_df.first().piece
    ]


def test_prediction_does_not_shuffle_a_record_per_row_and_subforest(spark, examples):
    model = fit_groves(replace(FOREST, trees=8), examples, ROWS)
    assert (
        max(
            stage.shuffleWriteRecords()
            for stage in capture_stages(spark, lambda: predicted(model, examples))
        )
        <= ROWS
    )
