"""Length-bucketed training batches that minimise padding within a per-batch token budget."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.tokens import TextEncoder
from tillroll.operators.ordering import with_row_index
from tillroll.runtime import materialize, create_local_df

MAX_LENGTH = 4_096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return up to ``buckets`` bucket boundaries that minimise padding, given an ascending length histogram.

    ``cost[j]`` is the minimum padded size of the first j lengths using the buckets so far. The optimal start of
    the last bucket is non-decreasing in j, so each dynamic programming layer is solved by divide and conquer.
    """
    prefix_sums = lengths_to_offsets(counts)
    num_lengths = len(lengths)
    cost = np.where(np.arange(num_lengths + 1) == 0, 0, np.iinfo(np.int64).max // 2)
    backpointers = []
    for _ in range(min(buckets, num_lengths)):
        next_cost = cost.copy()
        starts = np.zeros(num_lengths + 1, np.int64)
        stack = [(1, num_lengths, 0, num_lengths - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                costs = (
                    cost[candidates]
                    + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
                )
                starts[end], next_cost[end] = min_start + costs.argmin(), costs.min()
                stack += [
                    (min_end, end - 1, min_start, starts[end]),
                    (end + 1, max_end, starts[end], max_start),
                ]
        cost = next_cost
        backpointers.append(starts)
    boundaries = []
    while num_lengths:
        boundaries.append(int(lengths[num_lengths - 1]))
        num_lengths = backpointers.pop()[num_lengths]
    return boundaries[::-1]


def plan_batches(
    documents: DataFrame,
    key: str = "doc_id",
    length_col: str = "n_tokens",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Split documents into sequences of at most ``max_length`` tokens and assign each sequence to a batch.

    The result has one row per sequence: the key, ``token_start`` and ``n_tokens`` within the document, its
    ``bucket`` and that bucket's ``padded_length``, its ``batch_id`` and its ``slot`` in the batch. Only the last
    batch of a bucket can be partially filled. Sequences are shuffled deterministically by seed and key.
    A document with a null or non-positive length yields one empty sequence, and duplicate rows are packed
    separately. Columns listed in ``carried`` are passed through.
    """
    if not (buckets > 0 and 0 < max_length <= token_budget):
        raise ValueError(
            "Packing needs a bucket, and a token budget that holds the longest sequence."
        )
    total_tokens = F.greatest(F.col(length_col).cast("long"), F.lit(0)).alias("total")
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    sequence_length = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    sequences = materialize(
        documents.select(F.col(key).alias("key"), total_tokens, *carried)
        .withColumn("token_start", F.explode_outer(starts))
        .select("key", "token_start", sequence_length.alias("n_tokens"), *carried)
        .withColumn("arrival", F.monotonically_increasing_id())
    )
    layout = _build_bucket_layout(sequences, buckets, token_budget)
    # The layout has at most one row per length, so it is small enough to broadcast.
    bucketed = sequences.join(
        F.broadcast(layout.select("n_tokens", "bucket")), "n_tokens"
    )
    with_sort_key = bucketed.withColumn(
        "lot", F.xxhash64("key", "token_start", F.lit(seed))
    )
    indexed = with_row_index(
        with_sort_key, "index", "bucket", "lot", "n_tokens", *carried, "arrival"
    )
    return indexed.join(F.broadcast(layout), ["n_tokens", "bucket"]).select(
        F.col("key").alias(key),
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        F.expr("first_batch + (index - first_index) div capacity AS batch_id"),
        F.expr("(index - first_index) % capacity AS slot"),
        *carried,
    )


def pack_texts(
    documents: DataFrame,
    encoder: TextEncoder,
    key: str = "doc_id",
    text: str = "text",
    pad_id: int = 0,
) -> DataFrame:
    """Return the ``plan_batches`` rows with padded ``input_ids``, partitioned by batch and sorted by batch and slot.

    Texts are tokenized twice, once to plan and once to fill the batches, because the token ids would take more
    space than the text. Rows with duplicate keys keep their own token ids.
    """
    texts = documents.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.xxhash64(key, text).alias("owner"),
    )
    plan = plan_batches(
        texts.withColumn("n_tokens", encoder.length("text")), "key", carried=["owner"]
    )
    assignments = plan.groupBy("owner").agg(
        F.collect_list(F.struct(*plan.drop("owner").columns)).alias("places")
    )
    joined = (
        texts.select("owner", "text")
        .repartition("owner")
        .dropDuplicates(["owner"])
        .join(assignments, "owner")
    )
    sequences = joined.select("places", encoder.ids("text").alias("ids")).select(
        F.inline("places"), "ids"
    )
    padded = (
        sequences.withColumn("input_ids", _slice_and_pad_ids(pad_id))
        .drop("ids")
        .withColumnRenamed("key", key)
    )
    return padded.repartition("batch_id").sortWithinPartitions("batch_id", "slot")


def fill_batches(
    plan: DataFrame,
    tokens: DataFrame,
    key: str = "doc_id",
    ids_col: str = "ids",
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per planned batch, with its ``batch_id`` and slot-ordered ``lengths`` and padded ``input_ids``.

    ``tokens`` must have one row for each key in the plan. Batch size is bounded by the token budget.
    """
    doc_tokens = tokens.select(
        F.col(key).alias("owner"), F.coalesce(ids_col, F.array()).alias("ids")
    )
    sequence = F.struct("slot", "n_tokens", _slice_and_pad_ids(pad_id).alias("ids"))
    joined = plan.join(doc_tokens, F.col(key).eqNullSafe(F.col("owner")))
    batches = joined.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(sequence)).alias("rows")
    )
    return batches.select(
        "batch_id",
        F.col("rows.n_tokens").alias("lengths"),
        F.col("rows.ids").alias("input_ids"),
    )


def _slice_and_pad_ids(pad_id: int) -> Column:
    """Slice a plan row's sequence from the document's ``ids`` and pad it to the bucket length."""
    sequence_ids = F.slice(
        "ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - F.col("n_tokens")).cast("int")
    )
    return F.concat(sequence_ids, padding)


def _build_bucket_layout(
    sequences: DataFrame, buckets: int, token_budget: int
) -> DataFrame:
    """Map each length to its bucket, with the bucket's padded length, batch capacity and first sequence and batch."""
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    boundaries = np.array(optimal_boundaries(lengths, counts, buckets), np.int64)
    first_index = lengths_to_offsets(counts)[
        np.append(0, lengths.searchsorted(boundaries, "right"))
    ]
    capacity = token_budget // np.maximum(boundaries, 1)
    first_batch = lengths_to_offsets(-(-np.diff(first_index) // capacity))
    bucket = boundaries.searchsorted(lengths)
    columns = (
        lengths,
        bucket,
        boundaries[bucket],
        capacity[bucket],
        first_index[bucket],
        first_batch[bucket],
    )
    schema = "n_tokens long, bucket int, padded_length long, capacity long, first_index long, first_batch long"
    return create_local_df(
        sequences.sparkSession, np.column_stack(columns).tolist(), schema
    )
