"""Near-duplicate embedding detection using connected components of a thresholded, recall-audited neighbour graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import crowds
from tillroll.llm.components import connected_components
from tillroll.llm.hot_keys import skew_join
from tillroll.llm.nn_descent import NNDescentConfig, NeighbourGraph
from tillroll.llm.vectors import group_by_dimension, is_valid_vector
from tillroll.runtime import materialize

DEFAULT_DESCENT_CONFIG = NNDescentConfig()
MIN_RECALL = 0.95
# Number of hash-sampled vectors compared against all vectors to estimate recall.
AUDIT_SIZE = 2_048
MAX_ATTEMPTS = 8

_AUDIT_BATCH_SIZE = 512


def find_embedding_duplicates(
    embeddings: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    config: NNDescentConfig = DEFAULT_DESCENT_CONFIG,
    min_recall: float = MIN_RECALL,
    audit_size: int = AUDIT_SIZE,
) -> DataFrame:
    """Return each row's integer key, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    Vectors are linked only if their double-precision cosine similarity is at least ``config.threshold``. While
    audited recall is below ``min_recall``, the graph is reseeded and NN-Descent is rerun, raising an error after
    ``MAX_ATTEMPTS``. Recall is the lower of the recall over all vectors and over those outside dense clusters.
    Each component is identified by its smallest key, and that row is kept.

    A vector has no links if it is null or zero, has a null or non-finite element, or has a null key. Vectors of
    different dimensions are never linked. Rows sharing a key are treated as one point, using their maximum vector.
    """
    rows = embeddings.select(
        F.col(key_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    valid_rows = rows.filter(F.col("id").isNotNull() & is_valid_vector("vector"))
    points = materialize(valid_rows.groupBy("id").agg(F.max("vector").alias("vector")))
    ground_truth = _count_true_links(points, config.threshold, audit_size)

    graph = NeighbourGraph.seeded(config, points).refined()
    attempts = 1
    while (
        recall := _audit_recall(
            graph, ground_truth, linked_points := _get_linked_points(graph), audit_size
        )
    ) < min_recall:
        if attempts == MAX_ATTEMPTS:
            raise RuntimeError(
                f"Recall stays at {recall:.3f}; use more neighbours or larger leaves."
            )
        graph = graph.reseeded(attempts).refined()
        attempts += 1

    keyed_rows = skew_join(rows.select("id").dropna(), linked_points, "id")
    all_rows = keyed_rows.unionByName(
        rows.select("id").filter("id IS NULL"), allowMissingColumns=True
    )
    component_id = F.coalesce("root", "id")
    return all_rows.select(
        F.col("id").alias(key_col),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _get_linked_points(graph: NeighbourGraph) -> DataFrame:
    """Return the ``id``, ``links`` count and component ``root`` of each point with at least one link.

    Links between unsaturated points come from the neighbour lists. The search stops early for saturated points, so
    their links are computed exactly, both inside and outside their cluster. External links can merge components.
    """
    threshold = graph.descent.threshold
    edges = (
        graph.links.filter("id > other")
        .select(F.col("id").alias("node"), "other")
        .distinct()
    )
    roots = connected_components(edges).withColumnRenamed("node", "id")
    counts = _count_neighbour_links(graph)
    if not graph.crowded().isEmpty():
        members = materialize(
            graph.crowded().join(roots, "id").join(graph.points, "id")
        )
        external_links = crowds.count_external_links(members, graph.points, threshold)
        counts = counts.union(external_links.select("id", "links")).union(
            crowds.count_intra_cluster_links(members, threshold)
        )
        cross_component_links = external_links.select("id", "root").join(
            roots, ["id", "root"], "left_anti"
        )
        if not cross_component_links.isEmpty():
            endpoints = F.greatest("id", "root").alias("node"), F.least(
                "id", "root"
            ).alias("other")
            edges = (
                roots.unionByName(cross_component_links)
                .filter("id != root")
                .select(*endpoints)
                .distinct()
            )
            roots = connected_components(edges).withColumnRenamed("node", "id")
    return materialize(
        counts.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id")
    )


def _count_neighbour_links(graph: NeighbourGraph) -> DataFrame:
    """Count known ``links`` between unsaturated points per ``id``, omitting points that have none."""
    unsaturated = graph.lists.filter(
        F.col("links").between(1, graph.descent.most_neighbours - 1)
    )
    neighbour_links = unsaturated.select("id", F.inline("neighbours")).filter(
        graph.descent.is_link
    )
    unsaturated_links = neighbour_links.join(
        graph.crowded().toDF("other"), "other", "left_anti"
    )
    return unsaturated_links.groupBy("id").agg(F.count("*").alias("links"))


def _count_true_links(
    points: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Count ``true_links`` per sampled ``id`` by brute force, omitting points that have none."""
    sample = points.orderBy(F.xxhash64("id")).limit(audit_size).toArrow()
    ids = sample["id"].to_numpy()
    queries = {
        vectors.shape[1]: (ids[indices], vectors)
        for indices, vectors in group_by_dimension(sample["vector"].combine_chunks())
    }
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, vectors in group_by_dimension(batch["vector"]):
                if vectors.shape[1] in broadcast_queries.value:
                    query_ids, query_vectors = broadcast_queries.value[vectors.shape[1]]
                    point_ids = batch["id"].to_numpy()[indices]
                    counts = np.zeros(len(query_ids), np.int64)
                    for start in range(0, len(vectors), _AUDIT_BATCH_SIZE):
                        block = slice(start, start + _AUDIT_BATCH_SIZE)
                        is_not_self = point_ids[block, None] != query_ids
                        counts += (
                            (vectors[block] @ query_vectors.T >= threshold)
                            & is_not_self
                        ).sum(axis=0)
                    yield pa.record_batch(
                        [query_ids[counts > 0], counts[counts > 0]], ["id", "links"]
                    )

    partial_counts = points.mapInArrow(count_links, "id long, links long")
    return materialize(
        partial_counts.groupBy("id").agg(F.sum("links").alias("true_links"))
    )


def _audit_recall(
    graph: NeighbourGraph,
    ground_truth: DataFrame,
    linked_points: DataFrame,
    audit_size: int,
) -> float:
    """Return the lower of the recall over all points and the recall over unsaturated points.

    Dense clusters are counted exactly and would mask missed links, so unsaturated points are sampled separately.
    """
    recall = _compute_recall(ground_truth, linked_points)
    if graph.crowded().isEmpty():
        return recall
    unsaturated = materialize(graph.points.join(graph.crowded(), "id", "left_anti"))
    return min(
        recall,
        _compute_recall(
            _count_true_links(unsaturated, graph.descent.threshold, audit_size),
            _count_neighbour_links(graph),
        ),
    )


def _compute_recall(ground_truth: DataFrame, linked_points: DataFrame) -> float:
    """Return the lower of micro-averaged and macro-averaged (per-point) recall, or 1 if there are no true links."""
    found_links = F.coalesce("links", F.lit(0))
    recalls = (
        F.sum(found_links) / F.sum("true_links"),
        F.avg(found_links / F.col("true_links")),
        F.lit(1.0),
    )
    return (
        ground_truth.join(linked_points, "id", "left").agg(F.least(*recalls)).first()[0]
    )
