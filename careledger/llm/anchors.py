"""Minimizer-based text segmentation that gives identical byte windows the same group and column alignment.

A window's anchor (its minimizer) is the fixed-length substring with the smallest hash, the leftmost on a tie.
It depends only on the window's contents, so identical windows have the same anchor at the same offset. Adjacent
windows usually share an anchor, and those that do are merged into one segment. Hashes are used only for
partitioning: a collision adds work but never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Base of the polynomial hash over an anchor's bytes: an odd constant with well-distributed bits.
_HASH_BASE = 0xD6E8FEB86659FD93
_WINDOWS_PER_BATCH = 2**17
_OFFSET_MASK = np.uint64(2**18 - 1)


@dataclass(frozen=True)
class ByteWindowSpec:
    """Anchor size and alignment for sliding windows of `length` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: the largest power of two up to a third of the window length, and at least 1.

        This is long enough to be selective and short enough to be shared by many adjacent windows.
        """
        return 1 << max(self.length // 3, 1).bit_length() - 1

    @property
    def starts(self) -> int:
        """Number of possible window start columns, with all anchors aligned to the last of them."""
        return self.length - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.starts + self.length - 1

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        hashes = (data + np.uint64(1)) * np.uint64(_HASH_BASE)
        span = 1
        while span < self.anchor_bytes:
            hashes = (
                hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
            )
            span = 2 * span
        return hashes

    def _anchor_offsets(self, hashes: np.ndarray) -> np.ndarray:
        min_keys = hashes & ~_OFFSET_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < self.starts:
            step = min(span, self.starts - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return (min_keys & _OFFSET_MASK).view(np.int64)

    def _stretches(self, text: bytes) -> Iterator[np.ndarray]:
        data = np.frombuffer(text, np.uint8)
        for batch_start in range(0, len(text) - self.length + 1, _WINDOWS_PER_BATCH):
            hashes = self._hashes(
                data[batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1]
            )
            offsets = self._anchor_offsets(hashes)
            boundaries = np.concatenate(
                [[0], np.flatnonzero(offsets[1:] != offsets[:-1]) + 1, [len(offsets)]]
            )
            segment_starts = boundaries[:-1]
            anchor_starts = offsets[boundaries[:-1]]
            start_columns = self.starts - 1 - (anchor_starts - segment_starts)
            yield np.array(
                [
                    hashes[anchor_starts].view(np.int64),
                    start_columns,
                    batch_start + segment_starts,
                    batch_start + boundaries[1:] + self.length - 1,
                ]
            )

    def pieces(self, text: bytes) -> np.ndarray:
        """Return one row per segment: anchor hash, start column, and start and end byte offsets in `text`."""
        return np.concatenate(
            [np.empty((4, 0), np.int64), *self._stretches(text)], axis=1
        ).T
