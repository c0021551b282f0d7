"""Tests for a training run and the dashboard metrics derived from its saved outputs.

The run's store and product forests use full-depth trees but fewer of them, which can only reduce
accuracy. The full-size forests are tested on a smaller dataset.
"""

import json
from pathlib import Path

import pandas as pd
import pytest

from tests.comparing import rows_of, select, to_pandas
from tillroll.jobs import dashboard, forecasts
from tillroll.models.specs import (
    DAILY_SALES,
    FORECASTS,
    PRODUCT_DEMAND,
    STORE_REVENUE,
    WEEKLY_SALES,
)

QUICK_FORECASTS = [spec.with_trees(3) for spec in FORECASTS]
RUN_TREES = 8
RUN_FORECASTS = [
    DAILY_SALES,
    WEEKLY_SALES,
    STORE_REVENUE.with_trees(RUN_TREES),
    PRODUCT_DEMAND.with_trees(RUN_TREES),
]


def read_saved_hyperparameters(folder: Path, spec) -> tuple:
    """Read total trees, max depth and min rows per leaf from the Spark ML metadata of a model's sub-forests."""
    metadata_paths = folder.glob(
        f"models/{spec.name}_model/groves/*/stages/*/metadata/part-*"
    )
    metadata = [json.loads(path.read_text()) for path in metadata_paths]
    (params,) = {
        (entry["paramMap"]["maxDepth"], entry["paramMap"].get("minInstancesPerNode"))
        for entry in metadata
    }
    assert len({entry["paramMap"]["seed"] for entry in metadata}) == len(metadata)
    return sum(entry["numTrees"] for entry in metadata), *params


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (forecasts.store_revenue_forecast, STORE_REVENUE),
        (forecasts.product_demand_forecast, PRODUCT_DEMAND),
    ],
)
def test_forest_defaults_to_400_full_depth_trees_with_min_two_rows_per_leaf(
    spark, awkward_dir, out, job, spec
):
    job(spark, awkward_dir, out)
    assert read_saved_hyperparameters(Path(out), spec) == (400, 30, 2)
    assert spec in FORECASTS
