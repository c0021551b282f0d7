"""Chunk deduplication, so a byte-level tokenizer runs once per distinct chunk rather than per occurrence."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
)

# Pre-tokenization regex of the public byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SLICE_BYTES = 2**20

# UTF-8 leading bytes of whitespace and control characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def map_chunks(
    texts: pa.Array, convert: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of ``convert`` for consecutive slices of ``texts``.

    ``convert`` takes texts and returns a flat value array and the value count per text. It must process words
    independently, as it receives only the distinct chunks produced by splitting at ``SPLIT_PATTERN`` boundaries.
    """
    slices = list(_split_into_chunks(texts))
    encoded_slices = (
        pa.chunked_array([chunks for chunks, _ in slices], pa.binary())
        .dictionary_encode()
        .chunks
    )
    if encoded_slices:
        values, lengths = convert(encoded_slices[-1].dictionary.cast(pa.string()))
        starts = lengths_to_offsets(lengths)
        for encoded_slice, (_, text_offsets) in zip(
            encoded_slices, slices, strict=True
        ):
            indices = encoded_slice.indices.to_numpy()
            chunk_lengths = lengths[indices]
            yield values[concat_ranges(starts[indices], chunk_lengths)], np.diff(
                lengths_to_offsets(chunk_lengths)[text_offsets]
            )


def distinct_chunks(texts: pa.Array) -> pa.Array:
    return (
        pa.chunked_array(
            [chunks for chunks, _ in _split_into_chunks(texts)], pa.binary()
        )
        .unique()
        .cast(pa.string())
    )


def _split_into_chunks(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the chunk array for each consecutive slice of ``texts``, with each text's offset into that array."""
    for row_slice in slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        data, text_offsets = to_bytes_and_offsets(texts[row_slice])
        offsets = _chunk_offsets(data, text_offsets)
        # Append an empty chunk because Arrow drops slices that have no chunks.
        yield to_binary_array(
            data, np.append(offsets, offsets[-1])
        ), offsets.searchsorted(text_offsets)


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the split pattern starts a new word regardless of the wider context."""
    previous, current = data[:-2], data[1:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    after_visible_ascii = previous - 0x21 < 0x5E
    after_letter = (previous | 0x20) - ord("a") < 26
    is_boundary[1:-2] = (
        (current == ord(" ")) & ~_MAY_BE_SPACE[data[2:]]
        | (current == ord("\n")) & after_visible_ascii
        | ((current == ord(".")) | (current == ord(","))) & after_letter
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
