"""Segment customers into loyal and occasional audiences using k-means with deterministic initialisation.

Spark's ``KMeans`` does not accept an initial assignment. With two centroids, each iteration is one small
aggregation in which the assignment is an expression over the previous centroids.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.operators.preparation import Scaling
from tillroll.plans.customers import BEHAVIOUR_FEATURES
from tillroll.plans.headlines import LOYAL, OCCASIONAL
from tillroll.runtime import cached

MAX_ITERATIONS = 300


def assign_audiences(profiles_df: DataFrame) -> DataFrame:
    """Return each customer's ``audience`` and ``distance`` to its centroid, given ``clustering_profiles``.

    Customers with above-average purchase frequency start as loyal. All customers are then reassigned to the
    nearest centroid until convergence, keeping their current assignment on a tie.
    """
    total_orders, num_customers = profiles_df.agg(
        F.sum("purchase_frequency"), F.count("*")
    ).first()
    initial_audience = F.when(
        F.col("purchase_frequency") * num_customers > total_orders, LOYAL
    ).otherwise(OCCASIONAL)
    points_df = profiles_df.select(
        "customer_id",
        initial_audience.alias("start"),
        *Scaling.fit(profiles_df, BEHAVIOUR_FEATURES).scaled(),
    )
    with cached(points_df):
        audience, centroids = _iterate_until_converged(points_df)
    squared_distances = [
        F.when(F.col("audience") == name, _squared_distance(centroid))
        for name, centroid in centroids.items()
    ]
    distance = F.sqrt(F.coalesce(*squared_distances, F.lit(0.0))).alias("distance")
    return points_df.withColumn("audience", audience).select(
        "customer_id", "audience", distance
    )


def _iterate_until_converged(
    points_df: DataFrame,
) -> tuple[Column, Mapping[str, Sequence[float]]]:
    """Run k-means and return the final assignment expression and the centroid of each non-empty cluster."""
    audience = F.col("start")
    centroids = {
        cluster.audience: cluster.centre
        for cluster in _update_centroids(points_df, audience, audience)
    }
    for _ in range(MAX_ITERATIONS):
        if len(centroids) < 2:
            break
        distance_diff = _squared_distance(centroids[LOYAL]) - _squared_distance(
            centroids[OCCASIONAL]
        )
        nearest_audience = F.when(distance_diff < 0, LOYAL).when(
            distance_diff > 0, OCCASIONAL
        )
        clusters = _update_centroids(points_df, audience, nearest_audience)
        centroids = {cluster.audience: cluster.centre for cluster in clusters}
        # Previous assignments are only needed to break ties, so the expression rarely has to grow.
        audience = (
            F.coalesce(nearest_audience, audience)
            if any(cluster.tied for cluster in clusters)
            else nearest_audience
        )
        if not any(cluster.moved for cluster in clusters):
            break
    return audience, centroids


def _update_centroids(
    points_df: DataFrame, current_audience: Column, nearest_audience: Column
) -> list[Row]:
    """Reassign points and return one row per audience with its centroid and whether any member moved or tied."""
    mean_exprs = ", ".join(f"avg({name})" for name in BEHAVIOUR_FEATURES)
    return (
        points_df.withColumns({"was": current_audience, "nearer": nearest_audience})
        .groupBy(F.expr("coalesce(nearer, was) AS audience"))
        .agg(
            F.expr(f"array({mean_exprs}) AS centre"),
            F.expr("bool_or(nearer <> was) AS moved"),
            F.expr("bool_or(nearer IS NULL) AS tied"),
        )
        .collect()
    )


def _squared_distance(centroid: Sequence[float]) -> Column:
    terms = (
        f"pow({name} - ({value!r}D), 2)"
        for name, value in zip(BEHAVIOUR_FEATURES, centroid, strict=True)
    )
    return F.expr(" + ".join(terms))
