"""Forecast model specifications: the target, features and learner of each model."""

from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tillroll.functions.dates import CALENDAR_FEATURES
from tillroll.plans.series import (
    DAILY_LAGS,
    PRODUCT,
    STORE,
    WEEKLY_CALENDAR,
    WEEKLY_LAGS,
)

SEED = 42
SAME_DAY_MEASURES = ("revenue", "quantity", "orders")

# The maximum tree depth that Spark supports.
FULL_DEPTH = 30


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees.

    ``bins`` is the number of bins for same-day sales features, and ``context_bins`` is the number
    for lags, rolling means and categorical features.
    """

    trees: int
    depth: int
    learning_rate: float
    bins: int = 128
    context_bins: int = 128

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            maxBins=self.bins,
            seed=SEED,
        )


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest that considers all features at each split and defaults to full depth."""

    trees: int
    depth: int = FULL_DEPTH
    rows_per_leaf: int = 2
    bins: int = 256
    context_bins: int = 32

    def estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.rows_per_leaf,
            featureSubsetStrategy="all",
            maxBins=self.bins,
            maxMemoryInMB=32,
            cacheNodeIds=True,
            checkpointInterval=50,
            seed=SEED,
        )


@dataclass(frozen=True)
class BranchedForest(Forest):
    """A ``Forest`` for long series, whose trees have too many nodes for Spark ML. Subtrees are trained in tasks."""


@dataclass(frozen=True)
class ForecastSpec:
    """Specification of a model over a series with one row per ``keys`` and ``date``.

    ``amounts`` are nullable numeric features; ``calendar`` features are small integers. ``categories`` are
    target-encoded: each value maps to its mean training target, and unseen values to the overall mean.
    A single split can then partition all stores or products, and the cost does not grow with cardinality.
    ``one_hot`` uses one-hot encoding instead, which needs one split per value.
    """

    name: str
    target: str
    learner: Boosting | Forest
    amounts: tuple[str, ...]
    calendar: tuple[str, ...] = CALENDAR_FEATURES
    categories: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    date: str = "order_date"
    one_hot: bool = False

    @property
    def prediction(self) -> str:
        return f"predicted_{self.target}"

    def leak_free(self) -> "ForecastSpec":
        """Return a copy without same-day sales features, which leak the target and inflate holdout scores."""
        numeric_features = tuple(
            name for name in self.amounts if name not in SAME_DAY_MEASURES
        )
        return replace(self, name=f"{self.name}_leak_free", amounts=numeric_features)

    def with_trees(self, num_trees: int) -> "ForecastSpec":
        """Return a copy with a different number of trees, for quick experiments."""
        return replace(self, learner=replace(self.learner, trees=num_trees))

    def with_indicators(self) -> "ForecastSpec":
        """Return a copy that one-hot encodes its categorical features."""
        return replace(self, one_hot=True)


DAILY_SALES = ForecastSpec(
    name="daily_sales",
    target="revenue",
    learner=Boosting(trees=250, depth=3, learning_rate=0.05),
    amounts=("quantity", "orders", *DAILY_LAGS.names),
)
WEEKLY_SALES = ForecastSpec(
    name="weekly_sales",
    target="revenue",
    learner=Forest(trees=300, bins=128, context_bins=128),
    amounts=("quantity", "orders", *WEEKLY_LAGS.names),
    calendar=WEEKLY_CALENDAR,
    date="week_ending",
)
STORE_REVENUE = ForecastSpec(
    name="store_revenue",
    target="revenue",
    learner=BranchedForest(trees=400),
    amounts=("quantity", "orders", *STORE.lags.names),
    categories=("store_id", "city", "state", "store_type"),
    keys=("store_id",),
)
PRODUCT_DEMAND = ForecastSpec(
    name="product_demand",
    target="quantity",
    learner=BranchedForest(trees=400),
    amounts=("revenue", "orders", *PRODUCT.lags.names),
    categories=("product_id", "category"),
    keys=("product_id",),
)
# Used for the chain's expected momentum. A minimum of 14 rows per leaf keeps one outlier day from being carried
# forward, and summing over all stores averages out per-tree noise, so few trees are needed.
STORE_OUTLOOK = replace(
    STORE_REVENUE.leak_free(), learner=BranchedForest(trees=48, rows_per_leaf=14)
)

FORECASTS = (DAILY_SALES, WEEKLY_SALES, STORE_REVENUE, PRODUCT_DEMAND)
