from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.packing import (
    BUCKETS,
    MAX_LENGTH,
    TOKEN_BUDGET,
    fill_batches,
    optimal_boundaries,
    plan_batches,
)
from tillroll.runtime import create_local_df


def assert_efficient_packing(plan, token_budget: int) -> None:
    batches = plan.groupby("batch_id").agg(
        bucket=("bucket", "min"),
        other=("bucket", "max"),
        width=("padded_length", "max"),
        slots=("slot", sorted),
    )
    sizes = batches["slots"].map(len)
    assert list(batches.index) == list(range(len(batches))) and batches[
        "bucket"
    ].equals(batches["other"])
    assert all(slots == list(range(len(slots))) for slots in batches["slots"])
    assert (sizes * batches["width"] <= token_budget).all()
    assert ((sizes + 1) * batches["width"] > token_budget)[
        batches["bucket"].duplicated(keep="last")
    ].all()
    boundaries = np.unique(plan["padded_length"])
    assert list(boundaries[boundaries.searchsorted(plan["n_tokens"])]) == list(
        plan["padded_length"]
    )


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    def total_padded_length(boundaries) -> int:
        return sum(
            count * min(end for end in boundaries if end >= length)
            for length, count in histogram.items()
        )

    lengths = sorted(histogram)
    actual = optimal_boundaries(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        num_buckets,
    )
    candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    assert len(actual) <= num_buckets
    assert total_padded_length(actual) == min(
        total_padded_length([*splits, lengths[-1]]) for splits in candidates
    )


def test_packs_all_sample_tokens_with_low_padding_overhead(spark, medium_dir):
    plan = jobs.packed_batches(spark, medium_dir).toArrow().to_pandas()
    token_ids = jobs.load_training_encoder(spark).ids("text")
    lengths_df = jobs.read_table(spark, medium_dir, "documents").select(
        "doc_id", F.size(token_ids)
    )
    assert plan.groupby("doc_id")["n_tokens"].sum().to_dict() == dict(
        lengths_df.collect()
    )
    assert plan["bucket"].nunique() == BUCKETS
    assert plan["padded_length"].sum() < 1.12 * plan["n_tokens"].sum()
    assert_efficient_packing(plan, TOKEN_BUDGET)


def test_plan_for_edge_cases_and_skewed_lengths_is_independent_of_partitioning(
    spark, configured
):
    rows = [
        (1, None),
        (2, 0),
        (3, -5),
        (4, 10),
        (5, 21),
        (None, 3),
        *[(6, 7)] * 40,
        *((n, 7) for n in range(7, 60)),
    ]
    lengths_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, n_tokens int")
    )
    plan_df = plan_batches(lengths_df, max_length=10, buckets=3, token_budget=30)
    edge_cases_df = plan_df.where("doc_id <= 5").select(
        "doc_id", "token_start", "n_tokens"
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 10),
        (5, 0, 10),
        (5, 10, 10),
        (5, 20, 1),
    ]
    assert sorted(edge_cases_df.collect()) == expected
    assert plan_df.count() == len(rows) + 2
    assert_efficient_packing(plan_df.toArrow().to_pandas(), 30)
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    repartitioned_plan_df = plan_batches(
        lengths_df.repartition(5), max_length=10, buckets=3, token_budget=30
    )
    assert collect_sorted(repartitioned_plan_df) == collect_sorted(plan_df)


def test_fill_batches_pads_token_ids(spark):
    tokens_df = create_local_df(
        spark,
        [(1, [1, 2, 3, 4, 5]), (None, [6]), (3, None)],
        "doc_id long, ids array<int>",
    )
    plan_df = plan_batches(
        tokens_df.withColumn("n_tokens", F.array_size("ids")),
        max_length=3,
        buckets=2,
        token_budget=6,
    )
    batches = fill_batches(plan_df, tokens_df, pad_id=-1).orderBy("batch_id").collect()
    assert [
        sorted(zip(row.lengths, row.input_ids, strict=True)) for row in batches
    ] == [
        [(0, [-1]), (1, [6])],
        [(2, [4, 5, -1]), (3, [1, 2, 3])],
    ]


def test_packing_job_preserves_all_token_ids(spark, tmp_path):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (99, " ".join(map(str, range(5_000))))]
    )
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.packed_batches(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, start, ids[start : start + MAX_LENGTH])
        for doc_id, ids in docs_df.select(
            "doc_id", jobs.load_training_encoder(spark).ids("text")
        ).collect()
        for start in range(0, len(ids), MAX_LENGTH)
    ]
    actual = [
        (row.doc_id, row.token_start, row.input_ids[: row.n_tokens]) for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr) and any(
        row.token_start for row in rows
    )
    assert all(
        row.input_ids[row.n_tokens :] == [0] * (row.padded_length - row.n_tokens)
        for row in rows
    )
    slots_by_batch = [
        [row.slot for row in batch]
        for _, batch in groupby(rows, lambda row: row.batch_id)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_batch)


def test_plan_batches_handles_empty_input_and_rejects_budget_below_max_length(spark):
    empty_df = create_local_df(spark, [], "doc_id long, n_tokens long")
    assert plan_batches(empty_df).collect() == []
    with pytest.raises(ValueError, match="token budget"):
        plan_batches(empty_df, max_length=10, token_budget=9)
