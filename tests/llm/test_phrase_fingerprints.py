import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm.phrase_fingerprints import (
    HASH_MULTIPLIER,
    SIGNATURE_SIZE,
    estimate_jaccard,
    phrase_signature,
    signature_to_hex,
)
from tillroll.runtime import create_local_df


def reference_phrases(text: str) -> set[str]:
    phrases, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in phrases:
            phrases.add(text[start:end])
            start = end
    return phrases


def test_signature_contains_bottom_k_phrase_hashes(spark):
    def reference_signature(text: str | None) -> str:
        hashes = sorted(
            {
                zlib.crc32(phrase.encode()) * HASH_MULTIPLIER % 2**32
                for phrase in reference_phrases(text or "")
            }
        )
        return "".join(f"{value:08x}" for value in hashes[:SIGNATURE_SIZE])

    assert reference_phrases("aababcab") == {"a", "ab", "abc"}
    actual_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", signature_to_hex(phrase_signature("text"))
    )
    assert collect_sorted(actual_df) == collect_sorted(
        (doc_id, reference_signature(text)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_jaccard_estimate_approximates_exact_similarity(spark):
    text = generate_text(1, 2_000)
    other_text = generate_text(2, 2_000, "zu qui ex by fog")
    pairs = [
        (text, text[:split] + other_text[split:]) for split in (0, 3_000, 8_000, 12_000)
    ] + [("abcd", "abxy"), ("", "a")]
    pairs_df = create_local_df(spark, pairs, "first string, second string")
    for left, right, estimate in pairs_df.select(
        "*", estimate_jaccard(*map(phrase_signature, pairs_df.columns))
    ).collect():
        left_phrases = reference_phrases(left)
        right_phrases = reference_phrases(right)
        tolerance = 0.1 if len(left_phrases | right_phrases) > SIGNATURE_SIZE else 1e-12
        assert estimate == pytest.approx(
            len(left_phrases & right_phrases) / len(left_phrases | right_phrases),
            abs=tolerance,
        )


def test_self_similarity_is_one_and_null_signature_returns_null(spark):
    signatures_df = documents(spark, EDGE_CASE_ROWS).select(
        phrase_signature("text").alias("own")
    )
    similarity_df = signatures_df.select(
        estimate_jaccard("own", "own"),
        estimate_jaccard("own", F.lit(None).cast("array<long>")),
    )
    assert set(similarity_df.collect()) == {(1.0, None)}


def test_handles_empty_input(spark):
    assert documents(spark, []).select(phrase_signature("text")).collect() == []
