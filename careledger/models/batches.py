"""Helpers for running NumPy on encoded rows in Spark tasks. Each batch is a matrix with one column per record."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchFunction = Callable[[np.ndarray], np.ndarray]

_TASKS_PER_MERGE = 64


@dataclass(frozen=True)
class Encoder:
    """Encode Arrow columns as a matrix by imputing and scaling numeric features and indexing categorical ones.

    `numbers` holds each numeric feature's fill value, center and scale; `levels` holds each categorical feature's
    frequent levels. Input columns must be ordered as numeric features, categorical features, then one rare-level
    flag for each categorical feature whose index is in `with_rare`.
    """

    numbers: list[tuple[float, float, float]]
    levels: list[list[str]]
    with_rare: list[int]

    @property
    def width(self) -> int:
        return len(self.numbers) + len(self.levels) + len(self.with_rare)

    def __call__(self, columns: Sequence[pa.Array]) -> np.ndarray:
        num_numeric = len(self.numbers)
        encoded = np.empty((num_numeric + len(self.levels), len(columns[0])))
        with np.errstate(over="ignore", invalid="ignore"):
            for row, column, (fill_value, center, scale) in zip(
                encoded, columns, self.numbers
            ):
                row[:] = (column.fill_null(fill_value).to_numpy() - center) / scale
        for row, column, frequent_levels in zip(
            encoded[num_numeric:], columns[num_numeric:], self.levels
        ):
            # Null is prepended to the lookup values, then mapped to the same code as the first level.
            indices = pc.index_in(
                column, pa.array([None, *frequent_levels], column.type)
            ).fill_null(len(frequent_levels) + 2)
            row[:] = np.maximum(indices.to_numpy() - 1, 0)
        for feature_index, is_rare in zip(self.with_rare, columns[len(encoded) :]):
            encoded[
                num_numeric + feature_index, is_rare.to_numpy(zero_copy_only=False)
            ] = len(self.levels[feature_index])
        return encoded


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return np.ascontiguousarray(
        list_array.flatten().to_numpy().reshape(len(list_array), -1).T
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    width, num_records = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_records + 1, dtype=np.int32) * width, matrix.T.ravel()
    )


def _index_dtype(cardinality: int) -> np.dtype:
    return np.min_scalar_type(cardinality - 1)


def _dictionary_encode(matrix: np.ndarray) -> bytes:
    """Dictionary-encode each matrix row and serialize the dictionary sizes, dictionaries and indices, in that order.

    Training reads these bytes on every pass, and dictionary lookups are much faster than general-purpose decompression.
    """
    encoded_rows = [pa.array(row).dictionary_encode() for row in matrix]
    dictionaries = [row.dictionary.to_numpy() for row in encoded_rows]
    indices = [
        row.indices.to_numpy().astype(_index_dtype(len(row.dictionary)))
        for row in encoded_rows
    ]
    return b"".join(
        [np.array(list(map(len, dictionaries)), np.int64), *dictionaries, *indices]
    )


def pack_batches(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Pack each batch's encoded features and extra columns into one compressed row to avoid per-record Spark overhead."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra_columns = (
                column.to_numpy(zero_copy_only=False)
                for column in batch.columns[encoder.width :]
            )
            matrix = np.vstack([encoder(batch.columns), *extra_columns])
            values = _dictionary_encode(matrix)
            yield pa.record_batch(
                {
                    "width": [len(matrix)],
                    "records": [batch.num_rows],
                    "values": [values],
                }
            )

    return df.mapInArrow(pack_partition, "width bigint, records bigint, values binary")


def unpack_batch(width: int, records: int, values: bytes) -> np.ndarray:
    """Decode the matrix from a row produced by `pack_batches`."""
    dictionary_sizes = np.frombuffer(values, np.int64, width).tolist()
    matrix = np.empty((width, records))
    dictionary_offset = 8 * width
    indices_offset = 8 * (width + sum(dictionary_sizes))
    for row, size in zip(matrix, dictionary_sizes):
        dictionary = np.frombuffer(values, float, size, dictionary_offset)
        indices = np.frombuffer(values, _index_dtype(size), records, indices_offset)
        # All indices are in range; "clip" avoids the extra buffer and copy of the default mode.
        dictionary.take(indices, out=row, mode="clip")
        dictionary_offset = dictionary_offset + dictionary.nbytes
        indices_offset = indices_offset + indices.nbytes
    return matrix


def sum_partials(partials_rdd: RDD) -> tuple:
    """Sum tuples of arrays element-wise, on the driver for a few partitions or with a multi-level tree reduce for many."""
    depth = math.ceil(math.log(partials_rdd.getNumPartitions() + 1, _TASKS_PER_MERGE))
    return partials_rdd.treeReduce(
        lambda left, right: tuple(map(add, left, right)), depth
    )


def mean_over_codes(
    df: DataFrame, encoder: Encoder, compute_batch_sums: BatchFunction
) -> np.ndarray:
    """Sum the vectors from `compute_batch_sums` over all encoded batches and divide by the total row count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, num_records = 0.0, 0
        for batch in batches:
            totals = totals + compute_batch_sums(encoder(batch.columns))
            num_records += batch.num_rows
        if num_records:
            indices = np.arange(len(totals))
            yield pa.record_batch(
                {
                    "slot": indices,
                    "total": totals,
                    "records": np.full(len(totals), num_records),
                }
            )

    partial_sums_df = df.mapInArrow(
        sum_partition, "slot bigint, total double, records bigint"
    )
    means = (
        partial_sums_df.groupBy("slot").agg(F.sum("total") / F.sum("records")).collect()
    )
    return np.array([mean for _, mean in sorted(means)])


# Pickle this module by value so it ships with the model and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
