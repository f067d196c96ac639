"""Executor-side helpers that compute 64-bit hashes of words and word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

PARITY_WORDS = 16

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase A-Z, split on ASCII whitespace and return one hash per word."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def build_shingle_set(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of `shingle_size` words.

    Shorter input produces a single shingle, and empty input produces none.
    """
    shingle_size = min(shingle_size, len(word_hashes))
    num_shingles = len(word_hashes) - shingle_size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + num_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def parities(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap with one bit per hash bucket, set when the bucket holds an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes, Teodoro and Melo, 2020).
    """
    num_buckets = 64 * PARITY_WORDS
    counts = np.bincount(
        (shingles % np.uint64(num_buckets)).astype(np.intp), minlength=num_buckets
    )
    return np.packbits(counts % 2 == 1).view(np.int64)
