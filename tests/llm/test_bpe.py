import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.bpe import BytePairCodec
from tillroll.llm.chunks import SPLIT_PATTERN
from tillroll.llm.tokens import tokenizer_path

SINGLE_BYTES = tuple(bytes([byte]) for byte in range(256))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.load(spark, tokenizer_path(jobs.RANK_FILE))


def build_tiktoken_encoder(codec: BytePairCodec):
    ranks = {piece: rank for rank, piece in enumerate(codec.pieces)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_encoding_matches_tiktoken_and_round_trips(spark, small_dir, codec):
    encode = build_tiktoken_encoder(codec)
    expected = []
    for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text"):
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted(jobs.bpe_round_trip(spark, small_dir)) == collect_sorted(
        expected
    )


def test_edge_cases_and_random_strings_round_trip_with_small_blocks(spark, codec):
    rng = random.Random(0)
    fragments = [*"aaelst  \n\t.,-='1é日🍜 \x1f", "'ll", "---", "    "]
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(1, 500).replace(" ", "")),
        (21, "-" * 9_999 + "=" * 777),
        (22, "ha" * 9_999),
    ]
    rows += [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(100, 400)
    ]
    encoded_df = codec.encode(
        with_conflicting_columns(documents(spark, rows)),
        block_bytes=2_000,
        common_words=100,
    )
    encode = build_tiktoken_encoder(codec)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert collect_sorted(
        encoded_df.withColumn("decoded", codec.decode("ids"))
    ) == collect_sorted(expected)


def test_overlapping_pairs_merge_left_to_right(spark):
    small_codec = BytePairCodec((*SINGLE_BYTES, b"aa", b"ab", b"aaa", b"aaaa"))
    texts = [
        "aaa",
        "aaaaa",
        "aabaaab",
        "abaabaaaaaaab",
        "aaaabaaaaaaaaaaaaa",
        "aaaaab" * 9 + "a" * 41,
    ]
    expected = list(enumerate(map(build_tiktoken_encoder(small_codec), texts)))
    assert (
        collect_sorted(small_codec.encode(documents(spark, enumerate(texts))))
        == expected
    )


def test_encode_avoids_shuffle_and_handles_empty_input(spark, capsys):
    encoded_df = BytePairCodec(SINGLE_BYTES).encode(documents(spark, []))
    encoded_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert encoded_df.collect() == []


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec(SINGLE_BYTES[1:]).merges()
    with pytest.raises(ValueError, match="Token 256"):
        BytePairCodec((*SINGLE_BYTES, b"abc", b"ab")).merges()


@pytest.mark.parametrize("unfit", ["256", "-1", "-2", "NULL"])
def test_decode_rejects_invalid_token_ids(spark, unfit):
    with pytest.raises(Exception, match="beyond the vocabulary"):
        spark.sql(f"SELECT array(1, {unfit}) AS ids").select(
            BytePairCodec(SINGLE_BYTES).decode("ids")
        ).collect()


def test_decode_preserves_nulls_and_non_utf8_bytes(spark):
    ids_df = spark.createDataFrame([(None,), ([],), ([255, 0, 195],)], "ids array<int>")
    decoded_df = ids_df.select(
        BytePairCodec(SINGLE_BYTES).decode("ids").alias("decoded")
    )
    assert [row.decoded for row in decoded_df.collect()] == [None, b"", b"\xff\x00\xc3"]
