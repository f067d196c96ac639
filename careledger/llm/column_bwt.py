"""Column-wise suffix sorting and Burrows-Wheeler transform (BWT) for a collection of aligned strings.

Follows Bauer, Cox and Rosone (2013): iterate from the last column to the first, inserting one symbol of every
string per iteration. A suffix's rank is derived from its new symbol and the rank of the suffix it extends. Its
longest common prefix (LCP) with its predecessor is one more than a range minimum over the previous iteration.

Here the strings are aligned so that equal windows start in the same column, and each symbol is treated as a
(column, byte) pair. The suffixes of one iteration then form a BWT segment that later iterations never modify
(Durbin, 2014). Each iteration appends its segment to a file instead of rewriting earlier ones, so the work is
linear rather than quadratic in the string length, and only one segment is in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np

# Each byte is stored as its value plus one; 0 is padding for columns outside the string.
SYMBOL = np.dtype(np.uint16)
# Suffix record: string index, LCP length with the previous suffix, and the preceding (BWT) symbol.
SUFFIX = np.dtype([("string", np.uint16), ("common", np.uint16), ("transform", SYMBOL)])
MAX_STRINGS = MAX_COLUMNS = 2**16 - 1


def write_columns(
    strings: Sequence[bytes], start_columns: Sequence[int], width: int, sink: BinaryIO
) -> None:
    """Transpose the strings and write them to `sink`, last column first."""
    matrix = np.zeros((len(strings), width), SYMBOL)
    for row, string, start in zip(matrix, strings, start_columns):
        np.add(
            np.frombuffer(string, np.uint8),
            1,
            out=row[start : start + len(string)],
            dtype=SYMBOL,
        )
    sink.write(matrix.T[::-1].tobytes())


def _read_record_chunks(
    source: BinaryIO, dtype: np.dtype, records_per_chunk: int
) -> Iterator[np.ndarray]:
    while chunk := source.read(records_per_chunk * dtype.itemsize):
        yield np.frombuffer(chunk, dtype)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:end]` for each range using a sparse table. Ranges must be non-empty."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.zeros((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def build_index(columns_file: BinaryIO, num_strings: int, sink: BinaryIO) -> None:
    """Read the output of `write_columns` in one pass and append one sorted suffix segment per column to `sink`."""
    columns = _read_record_chunks(columns_file, SYMBOL, num_strings)
    order = np.arange(num_strings)
    lcp = np.zeros(num_strings, np.uint16)
    bwt = next(columns)
    segment = np.empty(num_strings, SUFFIX)
    finished = False
    while not finished:
        previous_ranks = np.argsort(bwt, kind="stable")
        first_symbols = bwt[previous_ranks]
        ties = np.flatnonzero(first_symbols[1:] == first_symbols[:-1])
        extended_lcp = (
            _range_minima(lcp, previous_ranks[ties] + 1, previous_ranks[ties + 1] + 1)
            + 1
        )
        order = order[previous_ranks]
        lcp = np.zeros_like(lcp)
        lcp[ties + 1] = extended_lcp
        preceding_column = next(columns, None)
        finished = preceding_column is None
        bwt = np.zeros_like(bwt) if finished else preceding_column[order]
        segment["string"], segment["common"], segment["transform"] = order, lcp, bwt
        sink.write(segment.tobytes())


def find_shared_prefixes(
    index_file: BinaryIO, num_strings: int, width: int, prefix_length: int
) -> np.ndarray:
    """Return a (string, column) mask of suffixes sharing their first `prefix_length` symbols with another in that column."""
    is_shared = np.zeros((width - prefix_length + 1, num_strings), bool)
    for column, segment in zip(
        reversed(range(width)), _read_record_chunks(index_file, SUFFIX, num_strings)
    ):
        if column < len(is_shared):
            matches = np.flatnonzero(segment["common"] >= prefix_length)
            is_shared[column, segment["string"][matches]] = is_shared[
                column, segment["string"][matches - 1]
            ] = True
    return is_shared.T
