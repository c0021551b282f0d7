"""Byte-aligned variable-length coding with separate control bytes (Stream VByte; Lemire et al., 2018).

An unsigned 32-bit value takes one to four little-endian data bytes. A control byte stores the byte length minus
one of four values, in two bits each, with the first value in the lowest bits. Each sequence is zero-padded to a
multiple of four values, so sequences never share a control byte.
"""

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: the lengths of its four values, and which of their sixteen bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_GROUP_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated sequences and return the control bytes and data bytes of each."""
    padded = np.insert(
        values.astype("<u4"),
        np.repeat(lengths_to_offsets(lengths)[1:], -lengths % 4),
        0,
    )
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )
    group_offsets = lengths_to_offsets((lengths + 3) // 4)
    return to_binary_array(control, group_offsets), to_binary_array(
        data, lengths_to_offsets(_GROUP_BYTES.take(control))[group_offsets]
    )


def decode(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode all sequences into a flat array, using one table lookup per control byte."""
    stored_mask = _STORED_BYTE_MASK.take(
        to_bytes_and_offsets(control)[0], axis=0
    ).ravel()
    padded = np.zeros(len(stored_mask), np.uint8)
    padded[np.flatnonzero(stored_mask)] = to_bytes_and_offsets(data)[0]
    pad_lengths = -lengths % 4
    return np.delete(
        padded.view("<u4"),
        concat_ranges(
            lengths_to_offsets(lengths + pad_lengths)[1:] - pad_lengths, pad_lengths
        ),
    )
