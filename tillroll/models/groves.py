"""Forests too large for one process, represented as the weighted mean of several Spark ML forests.

A full-depth tree has about as many nodes as training rows, and Spark ML holds an entire model in one process.
A forest is therefore split into subforests (``Grove``) with different seeds, which are stored in the shared folder
and read by the scoring tasks. Trees trained inside tasks are converted to Spark ML models only when they are saved.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from threading import Semaphore
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.branches import (
    train_trees,
    group_into_subforests,
    get_feature_levels,
)
from tillroll.models.grove_files import saved_votes, write_subforests
from tillroll.models.specs import SEED, Boosting, BranchedForest, Forest
from tillroll.models.splits import FeatureBins
from tillroll.models.votes import grown_votes
from tillroll.runtime import (
    broadcast_if_small,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from tillroll.sources import files

# Subforest size is tree count times training rows. Even moderately sized forests are split, to use more cores.
SMALLEST_GROVE, LARGEST_GROVE = 50_000, 200_000
DEFAULT_SUBFORESTS = 8
# Memory required to fit the largest subforest.
SUBFOREST_BYTES = 320 * 2**20

Result = TypeVar("Result")


@dataclass(frozen=True)
class Grove:
    """A subforest backed by one Spark ML model that adds ``prediction``, held in memory or referenced by path."""

    trees: int
    model: PipelineModel | str

    def open(self, spark: SparkSession) -> PipelineModel:
        return (
            PipelineModel.read().session(spark).load(self.model)
            if isinstance(self.model, str)
            else self.model
        )

    def save(self, spark: SparkSession, path: str) -> "Grove":
        if isinstance(self.model, str):
            files.copy_folder(spark, self.model, path)
        else:
            self.model.save(path)
        return replace(self, model=path)


@dataclass(frozen=True)
class TrainedSubforests:
    """A forest trained inside tasks, stored as a DataFrame with one compact row for each of ``count`` subforests."""

    learner: Forest
    levels: FeatureBins
    seeds: Sequence[int]
    count: int
    frame: DataFrame


Subforests = Sequence[Grove] | TrainedSubforests


def fit_groves(
    learner: Boosting | Forest, training_df: DataFrame, num_rows: int
) -> Subforests:
    """Fit subforests on ``num_rows`` materialised rows. Boosted trees depend on each other, so stay in one model."""
    forest_size = learner.trees * num_rows
    spark = training_df.sparkSession
    target_count = max(
        math.ceil(forest_size / LARGEST_GROVE),
        min(forest_size // SMALLEST_GROVE, DEFAULT_SUBFORESTS),
        1,
    )
    count = min(target_count, learner.trees) if isinstance(learner, Forest) else 1
    if isinstance(learner, BranchedForest):
        feature_bins = get_feature_levels(training_df)
        seeds = range(SEED, SEED + learner.trees)
        tree_parts_df = train_trees(learner, training_df, num_rows, feature_bins, seeds)
        return TrainedSubforests(
            learner,
            feature_bins,
            seeds,
            count,
            group_into_subforests(tree_parts_df, count),
        )
    folder = resolve_output_folder(spark)

    def fit_subforest(index: int) -> Grove:
        config = replace(learner, trees=len(range(index, learner.trees, count)))
        subforest = Grove(
            config.trees,
            PipelineModel(
                [config.estimator().setSeed(SEED + index * num_rows).fit(training_df)]
            ),
        )
        return subforest.save(spark, f"{folder}/{index}") if count > 1 else subforest

    return _run_throttled(
        spark, [partial(fit_subforest, index) for index in range(count)]
    )


def save_groves(spark: SparkSession, groves: Subforests, folder: str) -> list[int]:
    """Save each subforest as a Spark ML pipeline in a subfolder named by its index, and return the tree counts."""
    if isinstance(groves, TrainedSubforests):
        write_subforests(
            groves.learner,
            groves.frame,
            groves.levels,
            groves.seeds,
            groves.count,
            folder,
        )
        return [
            len(groves.seeds[index :: groves.count]) for index in range(groves.count)
        ]
    save_steps = {
        index: partial(subforest.save, spark, f"{folder}/{index}")
        for index, subforest in enumerate(groves)
    }
    run_concurrently(spark, save_steps, spark.sparkContext.defaultParallelism)
    return [subforest.trees for subforest in groves]


def with_prediction(groves: Subforests, features_df: DataFrame) -> DataFrame:
    """Add the mean ``prediction`` of all trees to rows that have ``features``."""
    if isinstance(groves, TrainedSubforests):
        num_trees = len(groves.seeds)
        sum_predictions = partial(grown_votes, groves.frame, groves.levels)
    elif len(groves) > 1:
        num_trees = sum(s.trees for s in groves)
        sum_predictions = partial(saved_votes, [s.model for s in groves])
    else:
        return groves[0].open(features_df.sparkSession).transform(features_df)
    indexed_df = materialize(
        features_df.withColumn("row", F.monotonically_increasing_id())
    )
    predictions_df = sum_predictions(indexed_df).select(
        "row", (F.col("vote") / num_trees).alias("prediction")
    )
    return indexed_df.join(broadcast_if_small(predictions_df), "row").drop("row")


def _run_throttled(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run steps that each hold a subforest in memory, limiting concurrency by core count and driver heap size."""
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    max_concurrency = max(
        min(max_heap_bytes // SUBFOREST_BYTES, spark.sparkContext.defaultParallelism), 1
    )

    def run_with_semaphore(step: Callable[[], Result]) -> Result:
        with _shared_semaphore(max_concurrency):
            return step()

    throttled_steps = {
        index: partial(run_with_semaphore, step) for index, step in enumerate(steps)
    }
    return list(run_concurrently(spark, throttled_steps, max_concurrency).values())


@cache
def _shared_semaphore(count: int) -> Semaphore:
    """Return the semaphore shared by all models that are fitted or applied concurrently."""
    return Semaphore(count)
