"""Lempel-Ziv phrase fingerprints for approximating compression distance (Raff and Nicholas, 2017).

A text is parsed into a dictionary by repeatedly taking the shortest unseen phrase. Texts that compress well
together share many phrases, and a bottom-k sketch of the phrase hashes estimates that overlap. All three public
functions return column expressions that need no shuffle.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.batches import iter_texts, to_list_array, lengths_to_offsets
from tillroll.llm.columns import text_or_empty

SIGNATURE_SIZE = 128
# Each phrase's CRC-32 is multiplied by this odd constant to decorrelate the checksums of similar phrases.
HASH_MULTIPLIER = 0x9E3779B1


def phrase_signature(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest distinct 32-bit phrase hashes of the full text, in ascending order.

    Null or empty text yields an empty array.
    """

    @F.arrow_udf("array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = [
            _bottom_k_hashes(_extract_phrases(text), size) for text in iter_texts(texts)
        ]
        return to_list_array(
            np.concatenate(signatures),
            lengths_to_offsets([len(hashes) for hashes in signatures]),
        )

    return compute_signatures(text_or_empty(text))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from signatures of the given size.

    The result is 1 for identical texts, including empty ones, and null if either signature is null.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    num_shared = F.array_size(F.array_intersect(sample, F.array_intersect(left, right)))
    return F.when(F.array_size(left) + F.array_size(right) == 0, 1.0).otherwise(
        num_shared / F.array_size(sample)
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as eight lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def _bottom_k_hashes(phrases: set[str], size: int) -> np.ndarray:
    checksums = np.fromiter(
        map(zlib.crc32, map(str.encode, phrases)), np.uint32, len(phrases)
    )
    hashes = np.sort(checksums * np.uint32(HASH_MULTIPLIER)).astype(np.int64)
    return hashes[np.diff(hashes, prepend=-1) > 0][:size].copy()


def _extract_phrases(text: str) -> set[str]:
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases
