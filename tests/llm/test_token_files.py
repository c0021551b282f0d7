import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import chunks, jobs, token_files, tokens, vbyte
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokens import TextEncoder, tokenizer_path
from tillroll.runtime import create_local_df

TEXT_FRAGMENTS = [*"aZs1  \n\n\t\r.,'é \x85 —\u3000カ", "'ll", "<|endoftext|>"]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name).removeprefix("file://"))


@pytest.fixture(scope="module")
def tokenizer():
    return load_reference_tokenizer(jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def remembering(tokenizer):
    return tokens._ChunkEncoder(tokenizer)


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=9),
        min_size=1,
    )
)
@settings(deadline=None)
def test_vbyte_round_trip(sequences):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint32
    )
    lengths = np.array([len(sequence) for sequence in sequences])
    control, data = vbyte.encode(values, lengths)
    assert list(vbyte.decode(control, data, lengths)) == list(values)
    assert list(vbyte.decode(control[-1:], data[-1:], lengths[-1:])) == sequences[-1]


def test_vbyte_control_and_data_byte_layout():
    control, data = vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=500)
def test_chunking_preserves_token_ids(tokenizer, remembering, texts):
    ((ids, lengths),) = chunks.map_chunks(pa.array(texts), remembering)
    actual = [list(text_ids) for text_ids in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [tokenizer.encode(text).ids for text in texts]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_edge_cases(spark, monkeypatch, name):
    monkeypatch.setattr(chunks, "SLICE_BYTES", 8)
    encoder = TextEncoder(spark, tokenizer_path(name), end_id=2)
    reference = load_reference_tokenizer(name)
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual_df = documents(spark, EDGE_CASE_ROWS).select(
        "doc_id", encoder.ids("text"), encoder.length("text")
    )
    assert collect_sorted(actual_df) == collect_sorted(
        (doc_id, ids, len(ids)) for doc_id, ids in expected
    )


def test_sample_is_stored_in_doc_id_order_with_tokens_ranked_by_frequency(
    spark, small_dir, out, tokenizer, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    expected, counts = [], Counter()
    for doc_id, text in sorted(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text).ids, jobs.END_ID]
        expected.append(
            (doc_id, counts.total(), len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        counts.update(ids)
    assert sorted(jobs.token_file_index(spark, small_dir, out).collect()) == expected

    shards = [
        pq.read_table(path) for path in sorted(Path(out, "shards").glob("*.parquet"))
    ]
    stored = pa.concat_tables(shards).to_pydict()
    assert len(shards) > 1 and stored["doc_id"] == [row[0] for row in expected]
    assert sum(map(len, stored["control"] + stored["data"])) < 1.6 * counts.total()
    ids_by_rank = pq.read_table(Path(out, "ranks")).sort_by("rank")["id"].to_pylist()
    assert ids_by_rank == sorted(counts, key=lambda token: (-counts[token], token))


def test_tokenising_and_encoding_share_one_arrow_eval_python_node(spark, capsys):
    ids = jobs.load_training_encoder(spark).ids("text")
    token_files._encode_rows(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", ids).toDF("key", "ids")
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_edge_case_rows_round_trip_with_contiguous_offsets(spark, out):
    long_sequence = list(range(200_000))
    rows = [
        (None, [5]),
        (3, long_sequence),
        (1, None),
        (2, [7, 8]),
        (2, [7, 8]),
        (-4, []),
        (9, [70_000]),
    ]
    write_token_files(
        with_conflicting_columns(
            create_local_df(spark, rows, "doc_id long, ids array<int>")
        ),
        out,
    )
    assert collect_sorted(
        read_token_files(spark, out).drop("n_tokens")
    ) == collect_sorted(
        [(-4, 0, []), (1, 0, []), (2, 0, [7, 8]), (2, 2, [7, 8]), (3, 4, long_sequence)]
        + [(9, 200_004, [70_000]), (None, 200_005, [5])]
    )


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, out):
    empty_df = create_local_df(spark, [], "doc_id long, ids array<int>")
    write_token_files(empty_df, out)
    assert read_token_files(spark, out).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(empty_df, out)


def test_rejects_null_token_id(spark, out):
    with pytest.raises(Exception, match="Token ids must be"):
        write_token_files(
            create_local_df(spark, [(1, [1, None])], "doc_id long, ids array<int>"), out
        )
