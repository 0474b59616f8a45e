"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes triggers a chunk boundary about once per block size, and each chunk
contributes one signature character. An edit changes only the characters of nearby chunks, even if it shifts
the remaining text, so the edit distance between two signatures reflects the similarity of their texts.

Repetitive text triggers boundaries constantly or never. The block size therefore depends only on text length,
and chunks are limited to between a quarter of a block and three blocks, although the last may be shorter.

A fingerprint is `block size:signature:signature at twice the block size:checksum`. The second signature allows
comparing texts of somewhat different lengths. The format is specific to this library.
"""

import string
import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import map_column

# The block size is the smallest power of two (at least 2) for which this many blocks cover the whole text.
SIGNATURE_LENGTH = 64

_WINDOW_BYTES = 7
_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)

# Rolling hash multiplier: a prime close to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1

# Shorter signatures match too easily by chance, so similarity is normalized by at least this length.
_MIN_RELIABLE_LENGTH = 7


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of each full text. Null is treated as an empty string."""
    return map_column(text, _compute_fingerprints, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1.

    The score is the highest normalized Levenshtein similarity of their signatures at any shared block size.
    Returns 1 for identical fingerprints, 0 if they share no block size, and null if either is null.
    """
    a, b = (F.split(value, ":") for value in (left, right))
    block_size_ratio = a[0].cast("double") / b[0].cast("double")
    return (
        F.when(a == b, 1.0)
        .when(
            block_size_ratio == 1,
            F.greatest(
                _signature_similarity(a[1], b[1]), _signature_similarity(a[2], b[2])
            ),
        )
        .when(block_size_ratio == 2, _signature_similarity(a[1], b[2]))
        .when(block_size_ratio == 0.5, _signature_similarity(a[2], b[1]))
        .when(block_size_ratio.isNotNull(), 0.0)
    )


def _signature_similarity(left: Column, right: Column) -> Column:
    max_length = F.greatest(F.length(left), F.length(right))
    return (max_length - F.levenshtein(left, right)) / F.greatest(
        max_length, F.lit(_MIN_RELIABLE_LENGTH)
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_texts(texts)
    hashes = _compute_rolling_hashes(data, offsets)
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return pa.array(
        [
            _compute_fingerprint(data[start:end].tobytes(), hashes[start:end][:-1])
            for start, end in bounds
        ]
    )


def _compute_rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte. Windows do not cross text boundaries."""
    values = data.astype(np.uint32) + 1
    lengths = np.diff(offsets)
    hashes = np.zeros(len(data), np.uint32)
    for lag in range(_WINDOW_BYTES):
        term = np.roll(values, lag) * pow(_HASH_MULTIPLIER, lag + 1, 2**32)
        term[arrays.concat_ranges(offsets[:-1], np.minimum(lengths, lag))] = 0
        hashes += term
    return hashes


def _compute_fingerprint(text: bytes, hashes: np.ndarray) -> str:
    block_size = 2
    while block_size * SIGNATURE_LENGTH < len(text):
        block_size *= 2
    fine, coarse = (
        _compute_signature(text, _find_chunk_boundaries(hashes, size))
        for size in (block_size, 2 * block_size)
    )
    return f"{block_size}:{fine}:{coarse}:{zlib.crc32(text):08x}"


def _find_chunk_boundaries(hashes: np.ndarray, block_size: int) -> list[int]:
    """Return the offsets between chunks, given the rolling hash at every byte except the last.

    Within its allowed length range, a chunk ends at the first hash below 2^32 / block size. If there is
    none and the remaining text is too long for one chunk, it ends at the first occurrence of the minimum hash.
    """
    min_length = max(block_size // 4, 1)
    max_length = 3 * block_size
    triggers = [
        *(np.flatnonzero(hashes < 2**32 // block_size) + 1).tolist(),
        len(hashes) + 1,
    ]
    boundaries, start = [], 0
    while (min_end := start + min_length) <= len(hashes):
        end = triggers[bisect_left(triggers, min_end)]
        if end > start + max_length:
            end = min_end + int(hashes[min_end - 1 : start + max_length].argmin())
        if end <= len(hashes):
            boundaries.append(end)
        start = end
    return boundaries


def _compute_signature(text: bytes, boundaries: list[int]) -> str:
    offsets = [0, *boundaries, len(text)] if text else []
    return "".join(
        [
            _BASE64_ALPHABET[zlib.crc32(text[start:end]) % len(_BASE64_ALPHABET)]
            for start, end in zip(offsets, offsets[1:])
        ]
    )
