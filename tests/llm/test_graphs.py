"""Tests for connected components and the skew join."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from tests.llm.corpus import reference_connected_components
from tillroll.llm.components import connected_components
from tillroll.llm.hot_keys import skew_join
from tillroll.runtime import create_local_df


def test_connected_components_handles_paths_stars_self_loops_and_duplicate_edges(spark):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(-100, 100), 200)))
    edges += [(5_000, leaf) for leaf in range(4_700, 5_300)] + [
        (9_999, leaf) for leaf in range(9_000, 9_300)
    ]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(200)
    ]
    edges += [(700, 700), (801, 800), (800, 801), (801, 800)]
    actual = connected_components(
        create_local_df(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, configured):
    configured(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=8).select(
        F.expr("if(id % 3 = 0, 0, id) AS key")
    )
    joined_df = skew_join(
        skewed_df,
        spark.range(20_000).select(F.col("id").alias("key"), F.expr("-id AS value")),
        "key",
    )
    assert (
        joined_df.filter("value <=> if(key < 20000, -key, NULL)").count()
        == joined_df.count()
        == 30_000
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3_000
    )
