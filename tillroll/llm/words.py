"""Pre-tokenise blocks of texts into dictionary-encoded words. ``texts_df`` always has ``key`` and ``text`` columns."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillroll.llm.batches import (
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    slices_by_size,
)
from tillroll.llm.chunks import SPLIT_PATTERN, distinct_chunks, map_chunks


@dataclass(frozen=True)
class WordSplitter:
    """Splits text into words matching ``pattern``. Blocks of about ``block_bytes`` are formed during the scan."""

    pattern: str
    block_bytes: int

    def common_words(
        self, texts_df: DataFrame, max_chunks: int, max_chunk_bytes: int
    ) -> DataFrame:
        """Return arrays of ``words`` and their ``bytes`` from the short text chunks that occur in the most batches."""

        def deduplicate_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch([distinct_chunks(batch["text"])], ["text"])
                for batch in batches
            )

        def extract_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, _, _ = self._numbered(batch["text"])
                yield _to_single_row_batch(
                    {"words": words, "bytes": _to_byte_arrays(words)}
                )

        short_chunks_df = texts_df.mapInArrow(deduplicate_chunks, "text string").filter(
            F.octet_length("text") <= max_chunk_bytes
        )
        common_chunks_df = (
            short_chunks_df.groupBy("text")
            .count()
            .filter("count > 1")
            .orderBy(F.desc("count"), "text")
            .limit(max_chunks)
        )
        repartitioned_df = common_chunks_df.repartition(
            texts_df.sparkSession.sparkContext.defaultParallelism, "text"
        )
        return repartitioned_df.mapInArrow(
            extract_words, "words array<string>, bytes array<array<int>>"
        )

    def blocks(self, texts_df: DataFrame, encoded_words: pa.Table) -> DataFrame:
        """Return one row per block, given a bounded lookup table of ``words`` and their precomputed ``ids``.

        For a block's distinct words, ``known`` holds the ids of those in the table and ``unknown`` the bytes of
        the rest. Each entry in ``documents`` stores its ``words`` as indices into the concatenation of the two.
        """
        lookup_columns = [
            column.combine_chunks().flatten() for column in encoded_words.columns
        ]
        lookup_broadcast = texts_df.sparkSession.sparkContext.broadcast(lookup_columns)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known_words, known_ids = lookup_broadcast.value
            for keys, words, word_indices, lengths in self._split(batches):
                lookup_indices = pc.index_in(words, known_words)
                index_map = np.argsort(
                    pc.sort_indices(lookup_indices.is_null()).to_numpy()
                ).astype(np.int32)
                document_words = to_list_array(
                    index_map[word_indices], lengths_to_offsets(lengths)
                )
                columns = {
                    "known": known_ids.take(lookup_indices.drop_null()),
                    "unknown": _to_byte_arrays(words.filter(lookup_indices.is_null())),
                    "documents": pa.StructArray.from_arrays(
                        [keys, document_words], ["key", "words"]
                    ),
                }
                yield _to_single_row_batch(columns)

        int_array_type = ArrayType(IntegerType())
        document_schema = StructType([texts_df.schema["key"]]).add(
            "words", int_array_type
        )
        schema = (
            StructType()
            .add("known", ArrayType(int_array_type))
            .add("unknown", ArrayType(int_array_type))
        )
        return texts_df.mapInArrow(
            build_blocks, schema.add("documents", ArrayType(document_schema))
        )

    def _split(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_slice in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), self.block_bytes
            ):
                yield batch["key"][row_slice], *self._numbered(batch["text"][row_slice])

    def _numbered(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode texts into distinct words, a flat array of word indices and per-text word counts."""
        find_words = regex.compile(self.pattern).findall
        word_to_index = defaultdict(count().__next__)

        def encode_chunks(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            word_indices, offsets = [], [0]
            for chunk in chunks.to_numpy(zero_copy_only=False):
                word_indices += map(word_to_index.__getitem__, find_words(chunk))
                offsets.append(len(word_indices))
            return np.array(word_indices, np.int32), np.diff(offsets)

        encoded_slices = (
            map_chunks(texts, encode_chunks)
            if self.pattern == SPLIT_PATTERN
            else [encode_chunks(texts)]
        )
        word_indices, lengths = map(np.concatenate, zip(*encoded_slices, strict=True))
        return pa.array(word_to_index.keys(), pa.string()), word_indices, lengths


def _to_single_row_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: to_list_array(items, [0, len(items)]) for name, items in columns.items()}
    )


def _to_byte_arrays(words: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(words)
    return to_list_array(data.astype(np.int32), offsets)
