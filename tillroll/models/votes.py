"""Forest scoring as a cross join of subforests and row blocks, so no task holds the whole forest or all rows."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.splits import (
    LEAF,
    FeatureBins,
    get_child_indices,
    find_leaf_indices,
    matrix,
    packed,
    unpack_arrays,
)
from tillroll.runtime import materialize

# Approximate number of rows that a task scores with one subforest at a time.
SCORING_BATCH_ROWS = 20_000

TreePredictor = Callable[[pa.ListScalar, np.ndarray], Iterator[np.ndarray]]


def sum_tree_predictions(
    subforests_df: DataFrame, numbered: DataFrame, predict_trees: TreePredictor
) -> DataFrame:
    """Return the sum of all tree predictions as ``vote``, for each materialised ``row`` with ``features``.

    ``predict_trees`` yields each tree's predictions, given the ``contents`` of a subforest and a feature matrix.
    """

    def pack_block(block: pa.Table) -> pa.Table:
        packed_rows = packed(
            {"row": block["row"]}, matrix(block["features"].combine_chunks())
        )
        return pa.table({"number": block["number"][:1], "block": [packed_rows]})

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for contents, block_id, block in zip(*batch.columns, strict=True):
                row_ids, features = unpack_arrays([block])
                predictions = list(predict_trees(contents, features))
                # Divide and multiply back to match the rounding of Spark ML's mean prediction for the subforest.
                packed_sums = packed(
                    {
                        "row": row_ids,
                        "vote": sum(predictions) / len(predictions) * len(predictions),
                    }
                )
                yield pa.record_batch({"number": [block_id], "ballot": [packed_sums]})

    def merge_partial_sums(table: pa.Table) -> pa.Table:
        row_ids, _ = unpack_arrays(table["ballot"][:1])
        partial_sums = np.array(
            [unpack_arrays([packed_sums])[1] for packed_sums in table["ballot"]]
        )
        # Sum in sorted order so that floating-point rounding does not depend on task completion order.
        partial_sums.sort(axis=0)
        return pa.table({"row": row_ids, "vote": sum(partial_sums)})

    block_id = F.pmod(
        F.xxhash64("row"), max(math.ceil(numbered.count() / SCORING_BATCH_ROWS), 1)
    ).alias("number")
    features_df = numbered.select(
        block_id, "row", vector_to_array(F.col("features")).alias("features")
    )
    blocks_df = materialize(
        features_df.groupBy("number").applyInArrow(
            pack_block, "number bigint, block binary"
        )
    )
    # Either side can be too large to broadcast.
    joined_df = subforests_df.select("contents").crossJoin(
        blocks_df.hint("shuffle_replicate_nl")
    )
    partial_sums_df = joined_df.mapInArrow(score_blocks, "number bigint, ballot binary")
    return partial_sums_df.groupBy("number").applyInArrow(
        merge_partial_sums, "row bigint, vote double"
    )


def grown_votes(
    grown: DataFrame, levels: FeatureBins, numbered: DataFrame
) -> DataFrame:
    """Apply ``sum_tree_predictions`` to the output of ``group_into_subforests``."""

    def predict_trees(
        trees: pa.ListScalar, features: np.ndarray
    ) -> Iterator[np.ndarray]:
        for tree in trees:
            _, cut, weight, total, _ = unpack_arrays([tree])
            node_idx = find_leaf_indices(
                features,
                levels.feature[cut],
                levels.threshold(cut),
                *get_child_indices(cut),
            )
            leaf_idx = (cut == LEAF).cumsum()[node_idx] - 1
            yield total[leaf_idx] / np.maximum(weight[leaf_idx], 1)

    return sum_tree_predictions(grown, numbered, predict_trees)
