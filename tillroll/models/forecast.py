"""Training, evaluation, persistence and inference for the forecast models."""

import json
import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.groves import (
    Grove,
    Subforests,
    fit_groves,
    save_groves,
    with_prediction,
)
from tillroll.models.predictors import fit_preprocessing
from tillroll.models.specs import BranchedForest, ForecastSpec
from tillroll.operators.holdout import (
    error_metrics,
    get_holdout_rows,
    get_training_rows,
    with_split,
)
from tillroll.plans.series import Panel
from tillroll.runtime import materialize, run_concurrently
from tillroll.sources import files
from tillroll.sources.sinks import write_json

ERROR_METRICS = ("mae", "rmse", "r2")
METRIC_DECIMALS = 4

# Each task sends statistics for every node of every tree, so it needs many rows to amortise that overhead.
# Fitting subforests concurrently keeps the other cores busy.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class ForecastModel:
    """Fitted trees and their preprocessing pipeline. All saved stages are built-in, so any Spark job can load them."""

    spec: ForecastSpec
    preparation: PipelineModel
    groves: Subforests

    @classmethod
    def fit(cls, spec: ForecastSpec, train_df: DataFrame) -> "ForecastModel":
        """Fit deterministically on a materialised DataFrame. Empty input gives a model that predicts null."""
        num_rows, squares = train_df.agg(
            F.count("*"), F.sum(F.pow(spec.target, 2))
        ).first()
        if num_rows == 0:
            return cls(spec, PipelineModel([]), [])
        labelled_df = train_df.withColumn(
            "label", _round_for_exact_sums(spec.target, squares)
        )
        preparation = fit_preprocessing(spec, labelled_df)
        prepared_df = _prepare_training_data(spec, labelled_df, num_rows, preparation)
        return cls(spec, preparation, fit_groves(spec.learner, prepared_df, num_rows))

    @classmethod
    def load(
        cls, spark: SparkSession, spec: ForecastSpec, folder: str
    ) -> "ForecastModel":
        path = f"{folder}/{spec.name}_model"
        tree_counts = json.loads(files.read_text(spark, f"{path}/groves.json"))["trees"]
        subforests = [
            Grove(num_trees, f"{path}/groves/{i}")
            for i, num_trees in enumerate(tree_counts)
        ]
        return cls(spec, PipelineModel.read().session(spark).load(path), subforests)

    def save(self, folder: str) -> None:
        """Save the Spark ML preprocessing pipeline, with each subforest as a separate pipeline in its directory."""
        spark = SparkSession.active()
        path = f"{folder}/{self.spec.name}_model"
        # Saving the preprocessing pipeline clears its directory, so stage the subforests outside it.
        with files.scratch_folder(spark, folder) as staging_dir:
            steps = {
                "preparation": partial(self.preparation.write().overwrite().save, path),
                "groves": partial(
                    save_groves, spark, self.groves, f"{staging_dir}/groves"
                ),
            }
            if tree_counts := run_concurrently(spark, steps)["groves"]:
                files.move_folder(spark, f"{staging_dir}/groves", f"{path}/groves")
        write_json(spark, {"trees": tree_counts}, path, "groves")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_<target>`` to a DataFrame that contains the model's predictors."""
        if not self.groves:
            return df.withColumn(self.spec.prediction, F.lit(None).cast("double"))
        scored_df = with_prediction(
            self.groves, self.preparation.transform(df).select(*df.columns, "features")
        )
        return scored_df.select(
            *df.columns, F.col("prediction").alias(self.spec.prediction, metadata={})
        )

    def predict_at_least_zero(self, df: DataFrame) -> DataFrame:
        """Run ``predict`` and clip at zero, since forecasts used for planning must not be negative."""
        prediction_col = self.spec.prediction
        return self.predict(df).withColumn(
            prediction_col, F.greatest(prediction_col, F.lit(0.0))
        )

    def next_day(self, panel: Panel) -> DataFrame:
        """Forecast the next day for each entity in a materialised panel, using its latest observed day."""
        scored_df = self.predict_at_least_zero(panel.carried_forward())
        entity_cols = (panel.entity.key, *panel.entity.attributes)
        return materialize(
            scored_df.select("order_date", *entity_cols, self.spec.prediction)
        )


@dataclass(frozen=True)
class Forecast:
    """A model fitted on the early part of a series, with the later rows held out for evaluation."""

    model: ForecastModel
    held_out: DataFrame

    @classmethod
    def train(cls, spec: ForecastSpec, features: DataFrame) -> "Forecast":
        """Split the feature data chronologically and fit on the training rows only."""
        split_df = with_split(
            materialize(features.dropna(subset=spec.target)), spec.keys, spec.date
        )
        model = ForecastModel.fit(spec, get_training_rows(split_df))
        return cls(model, get_holdout_rows(split_df).select(features.columns))

    @cached_property
    def predictions(self) -> DataFrame:
        """The held-out rows with their actual and predicted values."""
        spec = self.model.spec
        scored_df = self.model.predict(self.held_out)
        return materialize(
            scored_df.select(*spec.keys, spec.date, spec.target, spec.prediction)
        )

    @cached_property
    def scores(self) -> DataFrame:
        """A single-row DataFrame with ``model``, ``test_rows`` and the rounded error metrics."""
        spec = self.model.spec
        metrics_df = self.predictions.agg(*error_metrics(spec.target, spec.prediction))
        rounded_metrics = [
            F.round(name, METRIC_DECIMALS).alias(name) for name in ERROR_METRICS
        ]
        return metrics_df.select(
            F.lit(spec.name).alias("model"), "test_rows", *rounded_metrics
        )

    @cached_property
    def metrics(self) -> dict[str, float | None]:
        return self.scores.select(*ERROR_METRICS).first().asDict()


def _round_for_exact_sums(target: str, squares: float) -> Column:
    """Round the target just enough that all sums of its values and of their squares are exact.

    Tasks finish in any order, so floating-point errors in their sums would otherwise break ties between equally
    good splits. The sum of squares uses 48 of a double's 53 significand bits, leaving room for bootstrap weights.
    """
    step_size = 2.0 ** (math.frexp(math.sqrt(squares))[1] - 24)
    return F.rint(F.col(target) / step_size) * step_size


def _prepare_training_data(
    spec: ForecastSpec,
    labelled_df: DataFrame,
    num_rows: int,
    preparation: PipelineModel,
) -> DataFrame:
    """Preprocess and materialise the training rows.

    ``BranchedForest`` samples rows by ``hash``, so it needs no repartitioning. Spark ML's bootstrap samples depend
    on partitioning and row order, so its input is partitioned and sorted by value alone. Sorting also puts similar
    rows together. They take the same paths through the trees, which reduces cache misses.
    """
    grain = [*spec.keys, spec.date]
    if isinstance(spec.learner, BranchedForest):
        prepared_df = preparation.transform(labelled_df)
    else:
        partitioned_df = preparation.transform(
            labelled_df.repartition(math.ceil(num_rows / ROWS_PER_TASK), *grain)
        )
        prepared_df = partitioned_df.sortWithinPartitions(
            vector_to_array(F.col("features")), *grain
        )
    return materialize(
        prepared_df.select("features", "label", F.xxhash64(*grain).alias("hash"))
    )
