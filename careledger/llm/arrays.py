"""Moving between Arrow and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")


def iter_values(column: pa.Array) -> Iterator:
    """The values of a column as Python objects, one at a time."""
    return (value.as_py() for value in column)


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe"),
    )


def iter_blocks(
    items: Iterable[Item], size: Callable[[Item], int], block_size: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists that end as soon as they reach `block_size`."""
    block, filled = [], 0
    for item in items:
        block.append(item)
        filled += size(item)
        if filled >= block_size:
            yield block
            block, filled = [], 0
    if block:
        yield block
