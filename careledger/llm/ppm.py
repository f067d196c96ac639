"""Code lengths under prediction by partial matching (PPM), with escape method C, exclusions and static counts.

Based on Cleary and Witten (1984) and Moffat (1990). An n-gram is a byte and its preceding bytes, packed into one
integer with the last byte least significant. Dropping the lowest byte gives its context, and dropping the highest
gives the same byte in the next shorter context, so sorted arrays of n-grams form the levels of a context tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6

_BYTES_PER_BATCH = 2**20


def _last_bytes(packed: np.ndarray, num_bytes: int) -> np.ndarray:
    return packed & (1 << 8 * num_bytes) - 1


def grams(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield one packed n-gram per byte, in batches of bounded size. The text is left-padded with line feeds."""
    windows = np.ndarray(len(text), ">i8", b"\n" * 7 + text, strides=1) if text else ()
    for start in range(0, len(text), _BYTES_PER_BATCH):
        yield _last_bytes(windows[start : start + _BYTES_PER_BATCH], order + 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


@dataclass(frozen=True)
class ContextLevel:
    """The contexts of one length, and the `counts` of the `grams` observed in them.

    Per context, `kinds` is the number of distinct following bytes, which is also the escape count, and `totals` is
    the sum of all counts including the escape. `ruled_out` is the total count of those bytes in the next shorter
    context, where they are excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    kinds: np.ndarray
    totals: np.ndarray
    ruled_out: np.ndarray


def build_context_tree(
    max_order_grams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build the levels for context lengths 0 to `order` from the highest-order n-gram counts."""
    levels: list[ContextLevel] = []
    for length in range(order + 1 if len(max_order_grams) else 0):
        level_grams, gram_idx = np.unique(
            _last_bytes(max_order_grams, length + 1), return_inverse=True
        )
        gram_counts = np.bincount(gram_idx, counts)
        contexts, context_idx, escape_counts = np.unique(
            level_grams >> 8, return_inverse=True, return_counts=True
        )
        suffix_counts = (
            levels[-1].counts[
                _search_sorted_keys(levels[-1].grams, _last_bytes(level_grams, length))[
                    0
                ]
            ]
            if levels
            else None
        )
        totals = np.bincount(context_idx, gram_counts) + escape_counts
        levels.append(
            ContextLevel(
                level_grams,
                gram_counts,
                contexts,
                escape_counts,
                totals,
                np.bincount(context_idx, suffix_counts),
            )
        )
    return levels


def compute_code_lengths(
    tree: list[ContextLevel], query_grams: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including escapes from its longest known context."""
    bits = np.zeros(len(query_grams))
    pending_idx = np.arange(len(query_grams))
    excluded_counts = np.zeros(len(query_grams))
    for length, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(query_grams[pending_idx], length + 1)
        gram_idx, gram_found = _search_sorted_keys(level.grams, suffixes)
        context_idx, context_found = _search_sorted_keys(level.contexts, suffixes >> 8)
        symbol_counts = np.where(
            gram_found, level.counts[gram_idx], level.kinds[context_idx]
        )
        bits[pending_idx] += np.log2(
            np.where(
                context_found,
                (level.totals[context_idx] - excluded_counts) / symbol_counts,
                1,
            )
        )
        pending_idx = pending_idx[~gram_found]
        excluded_counts = np.where(context_found, level.ruled_out[context_idx], 0)[
            ~gram_found
        ]
    bits[pending_idx] += np.log2(256 - excluded_counts)
    return bits
