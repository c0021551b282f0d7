"""Near-duplicate detection with SimHash: fingerprint word shingles and link documents by Hamming distance."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import iter_texts
from tillroll.llm.columns import unique_column_name, text_or_empty
from tillroll.llm.components import connected_components
from tillroll.llm.hot_keys import skew_join
from tillroll.llm.pivots import BITS, find_links_within_radius
from tillroll.runtime import materialize

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long. A bit is 1 if it is set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time.
    A text with too few words forms a single shingle, and a text that is null or has no words hashes to zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        word_lists = (text.lower().split() for text in iter_texts(texts))
        return pa.array(
            (
                _majority_bits(_shingle_hashes(words, shingle_words))
                for words in word_lists
            ),
            pa.int64(),
        )

    return fingerprint(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each row's key, hex ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    All fingerprints within a Hamming distance of ``max_distance`` (inclusive) are linked. Null and empty
    texts are duplicates of each other. Rows with a null key are linked as usual, but never supply the component id.
    """
    hashed = documents.select(
        F.col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )
    grouped = _with_group_min_key(materialize(hashed), max_distance)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias(
        "fingerprint"
    )
    return grouped.select(
        F.col("key").alias(key), hex_fingerprint, F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest key (nulls last) in each of the ``near_duplicate_groups``.

    If that row has exact duplicates, only one copy is kept.
    """
    row_id = F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text"),
    )
    hashed = documents.select(
        row_id.alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )
    id_col = unique_column_name(documents, "identity")
    row_number_col = unique_column_name(documents, "copy")
    min_ids = (
        _fingerprint_groups(hashed, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias(id_col))
    )
    numbered = documents.withColumn(id_col, row_id).withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .join(min_ids, id_col, "left_semi")
        .drop(id_col, row_number_col)
    )


def _fingerprint_groups(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest key (``first``) and its connected component's ``root``."""
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = connected_components(
        find_links_within_radius(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _with_group_min_key(hashed: DataFrame, max_distance: int) -> DataFrame:
    groups = materialize(_fingerprint_groups(hashed, max_distance))
    min_keys = groups.groupBy("root").agg(F.min("first").alias("first"))
    component_ids = materialize(
        skew_join(groups.drop("first"), min_keys, "root").drop("root")
    )
    return skew_join(hashed, component_ids, "fingerprint")


def _shingle_hashes(words: list[bytes], shingle_words: int) -> Iterator[int]:
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    return map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(HASH_SEED),
    )


def _majority_bits(hashes: Iterator[int]) -> int:
    bit_counts, total = np.zeros(BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        total += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > total, bitorder="little"), "little", signed=True
    )
