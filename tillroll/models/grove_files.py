"""Write and score subforests in Spark ML's saved forest format, on the executors rather than the driver."""

import json
import time
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.specs import Forest
from tillroll.models.splits import (
    LEAF,
    FeatureBins,
    get_child_indices,
    find_leaf_indices,
    aggregate_leaf_sums,
    unpack_arrays,
)
from tillroll.models.votes import sum_tree_predictions
from tillroll.runtime import run_concurrently
from tillroll.sources import files

# Approximate number of rows that a task scores with a subforest at a time.
SCORING_BATCH_ROWS = 20_000

_STAGE_UID = "forest"
# Delta-encode the increasing ids, and skip dictionary encoding because few sums repeat. A model is always read
# in full, so data-skipping statistics would only slow down the write.
_PARQUET_OPTIONS = {
    "column_encoding": dict.fromkeys(
        ["treeID", "nodeData.id", "nodeData.rawCount"], "DELTA_BINARY_PACKED"
    ),
    "use_dictionary": False,
    "write_statistics": False,
    "compression": "zstd",
    "compression_level": 1,
    "store_schema": False,
}
_PARQUET_MAGIC = "PAR1"
_SCORING_FIELDS = (
    "id",
    "prediction",
    "leftChild",
    "rightChild",
    "split.featureIndex",
    "split.leftCategoriesOrThreshold",
)


def write_subforests(
    learner: Forest,
    subforests_df: DataFrame,
    feature_bins: FeatureBins,
    seeds: Sequence[int],
    num_subforests: int,
    folder: str,
) -> None:
    """Save each subforest from ``group_into_subforests`` as a pipeline in a numbered subdirectory of a new folder."""
    spark = subforests_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tree_params = {
        "impurity": "variance",
        "maxDepth": learner.depth,
        "minInstancesPerNode": learner.rows_per_leaf,
        "maxBins": learner.bins,
    }
    tree_metadata = _metadata(
        spark, "regression.DecisionTreeRegressionModel", "tree", tree_params
    )
    tree_metadata_df = spark.range(
        num_subforests, numPartitions=min(num_subforests, cores)
    ).select(
        F.col("id").alias("grove"),
        F.explode(
            F.sequence(
                F.lit(0), ((len(seeds) - 1 - F.col("id")) / num_subforests).cast("int")
            )
        ).alias("_1"),
        F.lit(tree_metadata).alias("_2"),
        F.lit(1.0).alias("_3"),
    )
    pipeline_metadata = _metadata(
        spark, "PipelineModel", "grove", {"stageUids": [_STAGE_UID]}
    )
    stage_dirs = [f"{folder}/{i}/stages/0_{_STAGE_UID}" for i in range(num_subforests)]

    def write_metadata(subforest_id: int) -> None:
        subforest_seeds = seeds[subforest_id::num_subforests]
        params = tree_params | {
            "featureSubsetStrategy": "all",
            "numTrees": len(subforest_seeds),
            "seed": subforest_seeds[0],
        }
        sizes = {"numFeatures": feature_bins.width, "numTrees": len(subforest_seeds)}
        forest_metadata = _metadata(
            spark, "regression.RandomForestRegressionModel", _STAGE_UID, params, **sizes
        )
        files.write_text(
            spark, f"{folder}/{subforest_id}/metadata/part-00000", pipeline_metadata
        )
        files.write_text(
            spark, f"{stage_dirs[subforest_id]}/metadata/part-00000", forest_metadata
        )

    def write_nodes(staging_dir: str) -> None:
        # The text writer copies raw bytes to any file system. Its line separator adds the trailing Parquet magic bytes.
        _encode_node_files(subforests_df, feature_bins).write.partitionBy("grove").text(
            f"{staging_dir}/nodes", "none", _PARQUET_MAGIC
        )

    def write_tree_metadata(staging_dir: str) -> None:
        tree_metadata_df.write.partitionBy("grove").parquet(
            f"{staging_dir}/trees", compression="zstd"
        )

    def move_staged_files(subforest_id: int, staging_dir: str) -> None:
        nodes_dir = f"{staging_dir}/nodes/grove={subforest_id}"
        (part_file,) = (
            name
            for name in files.list_names(spark, nodes_dir)
            if name.startswith("part-")
        )
        files.move_folder(
            spark, f"{nodes_dir}/{part_file}", f"{nodes_dir}/part-00000.parquet"
        )
        files.move_folder(spark, nodes_dir, f"{stage_dirs[subforest_id]}/data")
        files.move_folder(
            spark,
            f"{staging_dir}/trees/grove={subforest_id}",
            f"{stage_dirs[subforest_id]}/treesMetadata",
        )

    with files.scratch_folder(spark, folder) as staging_dir:
        # Write the small metadata files while the tasks write the nodes.
        writes = {
            "nodes": partial(write_nodes, staging_dir),
            "trees": partial(write_tree_metadata, staging_dir),
        }
        run_concurrently(
            spark,
            writes | {i: partial(write_metadata, i) for i in range(num_subforests)},
            cores,
        )
        run_concurrently(
            spark,
            {
                i: partial(move_staged_files, i, staging_dir)
                for i in range(num_subforests)
            },
            cores,
        )


def saved_votes(folders: Sequence[str], numbered: DataFrame) -> DataFrame:
    """Score rows with saved subforests, using ``sum_tree_predictions``."""

    def predict_per_tree(
        contents: pa.ListScalar, features: np.ndarray
    ) -> Iterator[np.ndarray]:
        column_names = ["treeID", *(f"nodeData.{name}" for name in _SCORING_FIELDS)]
        tables = (
            pq.ParquetFile(pa.BufferReader(part.as_buffer())).read(
                column_names, use_threads=False
            )
            for part in contents
        )
        nodes = pa.concat_tables(tables).flatten().flatten().select(column_names)
        sort_key = (nodes[0].to_numpy().astype(np.int64) << 32) + nodes[1].to_numpy()
        # Only files written by Spark ML need sorting.
        *scalar_columns, threshold_lists = (
            nodes if (np.diff(sort_key) > 0).all() else nodes.take(sort_key.argsort())
        ).columns
        _, node_id, prediction, left, right, feature = (
            column.to_numpy() for column in scalar_columns
        )
        threshold = np.zeros(len(nodes))
        threshold[np.flatnonzero(left != LEAF)] = (
            threshold_lists.combine_chunks().flatten().to_numpy()
        )
        for tree_slice in starmap(
            slice, pairwise([*np.flatnonzero(node_id == 0), len(nodes)])
        ):
            yield prediction[tree_slice][
                find_leaf_indices(
                    features,
                    feature[tree_slice],
                    threshold[tree_slice],
                    left[tree_slice],
                    right[tree_slice],
                )
            ]

    files_df = numbered.sparkSession.read.format("binaryFile").load(
        [f"{path}/stages/*/data" for path in folders]
    )
    if len(files_df.inputFiles()) == len(folders):
        subforests_df = files_df.select(F.array("content").alias("contents"))
    else:
        subforests_df = files_df.groupBy(F.regexp_replace("path", "[^/]*$", "")).agg(
            F.collect_list("content").alias("contents")
        )
    return sum_tree_predictions(subforests_df, numbered, predict_per_tree)


def _encode_node_files(
    subforests_df: DataFrame, feature_bins: FeatureBins
) -> DataFrame:
    """Encode each subforest's nodes as a Spark ML Parquet ``file``, without the trailing ``_PARQUET_MAGIC``.

    Arrow encodes whole columns at once, whereas Spark's writer would serialise the nested nodes row by row.
    """

    def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
        batch = pa.record_batch(fields)
        required_fields = [field.with_nullable(False) for field in batch.schema]
        return pa.StructArray.from_arrays(batch.columns, fields=required_fields)

    def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
        offsets = np.append(0, lengths.cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, values, pa.list_(pa.field("element", pa.float64(), nullable=False))
        )

    def build_node_batch(tree_id: int, tree: pa.BinaryScalar) -> pa.RecordBatch:
        _, split_bins, *leaf_stats = unpack_arrays([tree])
        weight, total, sum_squares = (
            aggregate_leaf_sums(split_bins, sums) for sums in leaf_stats
        )
        (left, right), is_leaf, safe_weight = (
            get_child_indices(split_bins),
            split_bins == LEAF,
            np.maximum(weight, 1),
        )
        squared_error = sum_squares - total**2 / safe_weight
        split = to_struct_array(
            featureIndex=np.where(
                is_leaf, LEAF, feature_bins.feature[split_bins]
            ).astype(np.int32),
            leftCategoriesOrThreshold=to_list_array(
                ~is_leaf, feature_bins.threshold(split_bins.compress(~is_leaf))
            ),
            numCategories=np.full(len(split_bins), -1, np.int32),
        )
        node_data = to_struct_array(
            id=np.arange(len(split_bins), dtype=np.int32),
            prediction=total / safe_weight,
            impurity=squared_error / safe_weight,
            impurityStats=to_list_array(
                np.full(len(split_bins), 3),
                np.column_stack([weight, total, sum_squares]).ravel(),
            ),
            rawCount=weight.astype(np.int64),
            gain=np.where(
                is_leaf,
                -1.0,
                (squared_error - squared_error[left] - squared_error[right])
                / safe_weight,
            ),
            leftChild=left,
            rightChild=right,
            split=split,
        )
        return pa.RecordBatch.from_struct_array(
            to_struct_array(
                treeID=np.full(len(split_bins), tree_id, np.int32), nodeData=node_data
            )
        )

    def encode_parquet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subforest_id, trees in zip(
                batch["grove"], batch["contents"], strict=True
            ):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    pa.Table.from_batches(
                        [build_node_batch(*tree) for tree in enumerate(trees)]
                    ),
                    sink,
                    **_PARQUET_OPTIONS,
                )
                yield pa.record_batch(
                    {
                        "grove": [subforest_id],
                        "file": [sink.getvalue()[: -len(_PARQUET_MAGIC)].to_pybytes()],
                    }
                )

    return subforests_df.mapInArrow(
        encode_parquet, "grove int, file binary"
    ).withColumn("file", F.col("file").cast("string"))


def _metadata(
    spark: SparkSession, kind: str, uid: str, params: dict, **extra_metadata: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.{kind}",
        "timestamp": int(time.time() * 1000),
        "uid": uid,
    }
    return json.dumps(
        {
            **header,
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )
