"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import get_hot_keys
from tillroll.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the (``node``, ``other``) edges with the smallest node in its component as ``root``.

    The edge count never grows, the number of iterations is logarithmic in the component size, and the edges of a
    high-degree node are never collected in a single task. Each iteration is checkpointed.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")
    while True:
        edges = materialize(edges)
        symmetric_edges = edges.select(node, other).union(edges.select(other, node))
        node_stats = materialize(_aggregate_node_stats(symmetric_edges))
        if node_stats.filter(
            (min_neighbour < node) & (min_neighbour != F.col("greatest"))
        ).isEmpty():
            return node_stats.select(node, F.least(node, min_neighbour).alias("root"))
        larger_neighbours = _with_min_neighbour(symmetric_edges, node_stats).filter(
            other >= node
        )
        large_star = materialize(
            larger_neighbours.select(
                other.alias("node"), F.least(node, min_neighbour).alias("other")
            )
        )
        with_min = _with_min_neighbour(large_star, _aggregate_node_stats(large_star))
        small_star = with_min.select(
            F.when(other == min_neighbour, node).otherwise(other).alias("node"),
            min_neighbour.alias("other"),
        )
        edges = small_star.distinct()


def _aggregate_node_stats(edges: DataFrame) -> DataFrame:
    aggregates = (
        F.count("*").alias("count"),
        F.min("other").alias("least"),
        F.max("other").alias("greatest"),
    )
    return edges.groupBy("node").agg(*aggregates)


def _with_min_neighbour(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``least``. Hot nodes use a broadcast join and salting to avoid skew."""
    hot_nodes = get_hot_keys(node_stats, "node").select("node", "least")
    joined = edges.join(F.broadcast(hot_nodes), "node", "left")
    salted_window = Window.partitionBy(
        "node", F.when(F.col("least").isNotNull(), F.col("other"))
    )
    return joined.withColumn(
        "least", F.coalesce("least", F.min("other").over(salted_window))
    )
