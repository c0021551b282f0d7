"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.batches import (
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    slices_by_size,
)
from tillroll.llm.chunks import SLICE_BYTES, map_chunks
from tillroll.llm.columns import text_or_empty
from tillroll.sources import files

_CHUNK_BATCH_SIZE = 200
_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_LENGTH = 32


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer file in ``folder`` (default: TOKENIZER_DIR). A folder without a scheme is local."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{Path(folder, name).absolute()}"
    )


class TextEncoder:
    """Encodes whole texts, adding no special tokens except an optional end id. Null is treated as empty.

    A byte-level tokenizer never merges across words, so its input is split at word boundaries and each
    distinct chunk is encoded once per worker. This produces the same ids at much lower cost.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int | None = None):
        # Workers reuse broadcast values across tasks, so this dict also caches each worker's encoder.
        self._shared = spark.sparkContext.broadcast(
            {"definition": files.read_text(spark, path)}
        )
        self._end_id = end_id

    def ids(self, text: Column | str) -> Column:
        broadcast_state = self._shared
        end_id = self._end_id

        @F.arrow_udf("array<int>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids, lengths in _encode_batches(broadcast_state.value, batches):
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(lengths), end_id)
                    lengths = lengths + 1
                yield to_list_array(ids, lengths_to_offsets(lengths))

        return tokenize(text_or_empty(text))

    def length(self, text: Column | str) -> Column:
        """Return the length of ``ids`` without transferring the ids back to Spark."""
        broadcast_state = self._shared
        extra_tokens = int(self._end_id is not None)

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(lengths + extra_tokens)
                for _, lengths in _encode_batches(broadcast_state.value, batches)
            )

        return count_tokens(text_or_empty(text))


class _ChunkEncoder:
    """Encodes chunks with a byte-level tokenizer, keeping the ids of short chunks in a bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known = pa.table(
            {
                "chunk": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per chunk."""
        table, indices = self._recalled(chunks)
        cache_misses = np.flatnonzero(indices < 0)
        starts_word = pc.match_substring_regex(
            chunks.take(cache_misses), r"^ \pL"
        ).to_numpy(zero_copy_only=False)
        for encode, mask in (
            (self._as_one_text, starts_word),
            (self._one_by_one, ~starts_word),
        ):
            missing = cache_misses[mask]
            if len(missing):
                new_chunks, indices[missing] = chunks.take(missing), len(
                    table
                ) + np.arange(len(missing))
                new_entries = pa.table(
                    [new_chunks, to_list_array(*encode(new_chunks))],
                    schema=table.schema,
                )
                table = pa.concat_tables([table, new_entries])
                cacheable = new_entries.filter(
                    pc.less_equal(
                        pc.binary_length(new_chunks), _MAX_CACHED_CHUNK_LENGTH
                    )
                )
                if len(self.known) < _MAX_CACHED_CHUNKS:
                    self.known = pa.concat_tables([self.known, cacheable])
        ids = table["ids"].take(indices).combine_chunks()
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

    def _recalled(self, chunks: pa.Array) -> tuple[pa.Table, np.ndarray]:
        """Look up distinct chunks in the cache. Return the hits and each chunk's index into them, or -1 for a miss.

        The cache can be much larger than the input, so it is scanned incrementally and never fully indexed or copied.
        """
        input_indices = pc.index_in(self.known["chunk"], chunks)
        cache_hits = input_indices.drop_null().to_numpy()
        indices = np.full(len(chunks), -1)
        indices[cache_hits] = np.arange(len(cache_hits))
        return self.known.filter(input_indices.is_valid()), indices

    def _as_one_text(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and offsets for chunks that always start a new word, so they can be concatenated for encoding."""
        texts = ("".join(batch) for batch in _iter_chunk_batches(chunks))
        encoded = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return ids, lengths_to_offsets(self.token_bytes[ids]).searchsorted(
            to_bytes_and_offsets(chunks)[1]
        )

    def _one_by_one(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in _iter_chunk_batches(chunks):
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(batch))
            )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _iter_chunk_batches(chunks: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        yield chunks[start : start + _CHUNK_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        ).tolist()


def _encode_batches(
    worker_state: dict, batches: Iterator[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token ids and per-text token counts for consecutive slices of the texts."""
    if "encode" not in worker_state:
        tokenizer = Tokenizer.from_str(worker_state["definition"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _supports_chunking(json.loads(worker_state["definition"])):
            worker_state["encode"] = partial(
                map_chunks, convert=_ChunkEncoder(tokenizer)
            )
        else:
            worker_state["encode"] = partial(_encode_texts, tokenizer)
    for texts in batches:
        for encoded in worker_state["encode"](texts):
            # Otherwise Arrow retains freed pages for the worker's lifetime, including all later stages.
            pa.default_memory_pool().release_unused()
            yield encoded
    pa.default_memory_pool().release_unused()


def _supports_chunking(definition: dict) -> bool:
    """Return whether splitting text with ``map_chunks`` is guaranteed to preserve this tokenizer's output."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_standard_byte_level
        or pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
    ):
        return False
    model = definition["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    covers_all_bytes = not has_affixes and all(
        char in model["vocab"] for char in ByteLevel.alphabet()
    )
    return covers_all_bytes and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search("[^!-~]|[.,]", token["content"])
        for token in definition.get("added_tokens", ())
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        encodings = tokenizer.encode_batch(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        yield np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])
