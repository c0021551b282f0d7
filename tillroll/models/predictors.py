"""Preprocessing that turns the predictor columns of a series into the ``features`` vector of a forecast model."""

import math
from functools import partial

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from tillroll.models.specs import SAME_DAY_MEASURES, ForecastSpec
from tillroll.operators.preparation import band_edges, medians
from tillroll.runtime import run_concurrently


def fit_preprocessing(spec: ForecastSpec, training_df: DataFrame) -> PipelineModel:
    """Fit the preprocessing pipeline on materialised rows with a ``label``. All of its stages can be saved."""
    encoded_cols = [f"{name}_code" for name in spec.categories]
    encoding_model = _fit_encoding(spec, training_df, encoded_cols)
    target_encoded_cols, one_hot_cols = (
        ([], encoded_cols) if spec.one_hot else (encoded_cols, [])
    )
    num_bins = {
        name: (
            spec.learner.bins
            if name in SAME_DAY_MEASURES
            else spec.learner.context_bins
        )
        for name in (*spec.amounts, *target_encoded_cols)
    }
    binning_stages = _fit_binning(encoding_model.transform(training_df), num_bins)
    feature_cols = [
        *(f"{name}_band" for name in num_bins),
        *spec.calendar,
        *one_hot_cols,
    ]
    return PipelineModel(
        [
            *encoding_model.stages,
            *binning_stages,
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
        ]
    )


def _fit_encoding(
    spec: ForecastSpec, training_df: DataFrame, encoded_cols: list[str]
) -> PipelineModel:
    if not spec.categories:
        return PipelineModel([])
    index_cols = [f"{name}_index" for name in spec.categories]
    indexer = StringIndexer(stringOrderType="alphabetAsc", handleInvalid="keep")
    if spec.one_hot:
        # The indexer gives unseen values the last index, which is the one that this encoder drops.
        encoder = OneHotEncoder()
    else:
        encoder = TargetEncoder(
            labelCol="label", targetType="continuous", handleInvalid="keep"
        )
    indexer.setInputCols(list(spec.categories)).setOutputCols(index_cols)
    return Pipeline(
        stages=[indexer, encoder.setInputCols(index_cols).setOutputCols(encoded_cols)]
    ).fit(training_df)


def _fit_binning(training_df: DataFrame, num_bins: dict[str, int]) -> list[Transformer]:
    """Return stages that impute each numeric feature with its training median and add its bin index.

    Spark's trees always bin their features. Their default equal-frequency binning would put the busiest
    store in the same bin as stores a tenth its size. The medians are embedded as SQL literals because
    Spark's ``Imputer`` is approximate. A feature with no training values becomes a constant.
    """
    steps = {
        "medians": partial(medians, training_df, list(num_bins)),
        "edges": partial(band_edges, training_df, num_bins),
    }
    fill_values, bin_edges = run_concurrently(training_df.sparkSession, steps).values()
    bucketizer = Bucketizer(
        inputCols=[f"{name}_filled" for name in num_bins],
        outputCols=[f"{name}_bucket" for name in num_bins],
        splitsArray=[
            [-math.inf, *bin_edges.get(name, [0.0]), math.inf] for name in num_bins
        ],
    )
    impute_exprs = (
        f"coalesce({name}, {fill_values.get(name, 0.0)!r}D) AS {name}_filled"
        for name in num_bins
    )
    # Bucketizer marks its output as nominal. Adding 0 drops that metadata, so trees treat the bins as ordinal.
    ordinal_exprs = (f"{name}_bucket + 0 AS {name}_band" for name in num_bins)
    return [
        _add_columns_transformer(*impute_exprs),
        bucketizer,
        _add_columns_transformer(*ordinal_exprs),
    ]


def _add_columns_transformer(*exprs: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
