"""Exact substring deduplication: remove fixed-length substrings that occur more than once, using suffix sorting.

1. Split texts into pieces by anchor (`anchors`). An anchor that occurs once cannot be part of a repeat, so only
   pieces with repeated anchors are kept. Identical pieces are deduplicated and carry an occurrence count.
2. Split groups with too many distinct pieces by adding more of their bytes to the group key, repeating as needed.
3. In each task, sort the suffixes of its groups column by column (`column_bwt`) and detect repeats from their
   common prefixes.
4. Join the repeated runs back to their documents, merge them and remove them from the text.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from careledger.llm.anchors import ByteWindowSpec
from careledger.llm.arrays import iter_values, iter_blocks, to_list_array
from careledger.llm.column_bwt import (
    MAX_COLUMNS,
    MAX_STRINGS,
    build_index,
    find_shared_prefixes,
    write_columns,
)
from careledger.llm.corpus import KEY_TYPE, bind, to_keyed_bytes, store, stored_as
from careledger.runtime import get_checkpoint_dir

_COLLECTION_STRINGS = 4096
_FILE_BUFFER_BYTES = 2**20
_BAND_SPLIT = 4
_PIECE_KEY_COLUMNS = ["group", "column", "digest"]
# A span is packed into one 64-bit integer: start offset in the high 32 bits, end offset in the low 32 bits.
_SPAN_OFFSET_BITS = 32
_PACKED_SPAN_INCREMENT = 1 << _SPAN_OFFSET_BITS | 1


@stored_as("wanted-anchors")
def _find_repeated_anchors(texts: DataFrame, windows: ByteWindowSpec) -> DataFrame:
    """Return the `anchors` of each `key` that occur more than once, within the same text or across texts."""

    def extract_capped_anchors(text: bytes) -> np.ndarray:
        anchors = np.sort(windows.pieces(text)[:, 0])
        return np.concatenate([anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]]])

    def extract_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = to_list_array(
                [extract_capped_anchors(text) for text in iter_values(batch["text"])],
                np.int64,
            )
            yield pa.record_batch({"key": batch["key"], "anchors": anchors})

    anchors_df = store(
        texts.mapInArrow(
            extract_partition_anchors, f"key {KEY_TYPE}, anchors array<long>"
        ),
        "anchors",
    )
    exploded_df = anchors_df.select("key", explode("anchors").alias("anchor"))
    repeated_df = store(
        exploded_df.groupBy("anchor").count().filter(col("count") > 1).select("anchor"),
        "shared-anchors",
    )
    return (
        exploded_df.join(repeated_df, "anchor")
        .groupBy("key")
        .agg(collect_set("anchor").alias("anchors"))
    )


def _with_digest(pieces_df: DataFrame) -> DataFrame:
    return pieces_df.withColumn("digest", unhex(sha2("symbols", 224)))


def _extract_pieces(texts: DataFrame, windows: ByteWindowSpec) -> DataFrame:
    """Return each text's distinct pieces whose anchor is in `anchors`, with their offsets in that text as `starts`."""

    def extract_text_pieces(
        row_index: int, text: bytes, anchors: list[int]
    ) -> Iterator[tuple]:
        repeated_anchors = set(anchors)
        starts_by_piece = defaultdict(list)
        for anchor, column, start, end in map(np.ndarray.tolist, windows.pieces(text)):
            if anchor in repeated_anchors:
                starts_by_piece[anchor, column, text[start:end]].append(start)
        return (
            (row_index, *piece, starts) for piece, starts in starts_by_piece.items()
        )

    def extract_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = chain.from_iterable(
                map(
                    extract_text_pieces,
                    range(len(batch)),
                    iter_values(batch["text"]),
                    iter_values(batch["anchors"]),
                )
            )
            for block in iter_blocks(pieces, lambda _: 1, _COLLECTION_STRINGS):
                row_indices, *columns = map(pa.array, zip(*block))
                keys = batch["key"].take(row_indices)
                yield pa.record_batch(
                    [keys, *columns], ["key", "group", "column", "symbols", "starts"]
                )

    return _with_digest(
        texts.mapInArrow(
            extract_partition_pieces,
            f"key {KEY_TYPE}, group long, column long, symbols binary, starts array<long>",
        )
    )


def _split_into_bands(pieces_df: DataFrame, band_width: int, length: int) -> DataFrame:
    """Split pieces into bands of `band_width` window start columns, regrouping by the bytes a band's windows share."""
    column = col("column")
    last_start = column + F.length("symbols") - length
    band_start = col("edge")
    first_in_band = greatest(column, band_start)
    last_in_band = least(last_start, band_start + band_width - 1)

    def slice_symbols(start: Column, end: Column) -> Column:
        return substring(
            "symbols", (start - column + 1).cast("int"), (end - start).cast("int")
        )

    bands_df = pieces_df.withColumn(
        "edge",
        explode(sequence(column - column % band_width, last_start, lit(band_width))),
    )
    band_piece = struct(
        xxhash64(
            "group",
            band_start,
            slice_symbols(band_start + band_width - 1, band_start + length),
        ).alias("group"),
        first_in_band.alias("column"),
        slice_symbols(first_in_band, last_in_band + length).alias("symbols"),
        transform("starts", lambda start: start + first_in_band - column).alias(
            "starts"
        ),
    )
    # Use a struct because in a flat select the lambda would resolve `column` to the new alias.
    return _with_digest(
        bands_df.select("key", band_piece.alias("piece")).select("key", "piece.*")
    )


def _split_oversized_groups(
    pieces_df: DataFrame, windows: ByteWindowSpec, max_group: int
) -> DataFrame:
    """Split groups until none exceeds `max_group` distinct pieces. At a band width of 1, each group has only one."""
    completed_dfs, band_width = [], windows.starts
    while True:
        pieces_df = store(pieces_df, "pieces")
        group_sizes_df = (
            pieces_df.select(*_PIECE_KEY_COLUMNS).distinct().groupBy("group").count()
        )
        oversized_df = store(
            group_sizes_df.filter(col("count") > max_group).select("group"),
            "crowded-groups",
        )
        if band_width == 1 or oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, pieces_df)
        band_width = max(band_width // _BAND_SPLIT, 1)
        completed_dfs.append(pieces_df.join(oversized_df, "group", "left_anti"))
        pieces_df = _split_into_bands(
            pieces_df.join(oversized_df, "group", "left_semi"),
            band_width,
            windows.length,
        )


def _index_and_scan(
    strings: tuple[bytes, ...],
    columns: tuple[int, ...],
    windows: ByteWindowSpec,
    temp_dir: str,
) -> np.ndarray:
    """Index one collection and scan it for shared prefixes, using two temporary files in the shared directory."""
    file_system, base_path = FileSystem.from_uri(
        f"{temp_dir}/suffixes-{uuid.uuid4().hex}"
    )
    with ExitStack() as cleanup_stack:

        def open_writer(suffix: str) -> pa.NativeFile:
            sink = file_system.open_output_stream(
                base_path + suffix, buffer_size=_FILE_BUFFER_BYTES
            )
            cleanup_stack.callback(file_system.delete_file, base_path + suffix)
            return sink

        def open_reader(suffix: str) -> pa.NativeFile:
            return file_system.open_input_stream(
                base_path + suffix, buffer_size=_FILE_BUFFER_BYTES
            )

        with open_writer(".columns") as sink:
            write_columns(strings, columns, windows.width, sink)
        with open_reader(".columns") as source, open_writer(".index") as sink:
            build_index(source, len(strings), sink)
        with open_reader(".index") as source:
            return find_shared_prefixes(
                source, len(strings), windows.width, windows.length
            )


def _find_repeated_runs(pieces_df: DataFrame, windows: ByteWindowSpec) -> DataFrame:
    """Return one row for each `span` of a piece that is covered by consecutive repeated windows."""
    checkpoint_dir = get_checkpoint_dir(pieces_df.sparkSession)

    def find_collection_runs(collection: list[tuple]) -> pa.RecordBatch:
        groups, columns, digests, strings, copy_counts = zip(*collection)
        first_start = np.array(columns)[:, None]
        last_start = (
            first_start
            + np.array([len(string) for string in strings])[:, None]
            - windows.length
        )
        in_bounds = (np.arange(windows.starts) >= first_start) & (
            np.arange(windows.starts) <= last_start
        )
        is_repeated = in_bounds & (
            _index_and_scan(strings, columns, windows, checkpoint_dir)
            | (np.array(copy_counts) > 1)[:, None]
        )
        row_indices, boundaries = np.nonzero(
            np.diff(is_repeated, prepend=False, append=False)
        )
        row_indices, (start, end) = (
            row_indices[::2],
            (boundaries - first_start[row_indices, 0]).reshape(-1, 2).T,
        )
        piece_keys = pa.record_batch(
            [pa.array(groups), pa.array(columns), pa.array(digests)], _PIECE_KEY_COLUMNS
        )
        return piece_keys.take(row_indices).append_column(
            "span", pa.array(start << _SPAN_OFFSET_BITS | end + windows.length - 1)
        )

    def find_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        groups = (list(members) for _, members in groupby(rows, itemgetter(0)))
        for block in iter_blocks(groups, len, _COLLECTION_STRINGS):
            yield find_collection_runs(list(chain.from_iterable(block)))

    distinct_df = pieces_df.groupBy(*_PIECE_KEY_COLUMNS, "symbols").agg(
        F.sum(size("starts")).alias("copies")
    )
    partitioned_df = distinct_df.repartition("group").sortWithinPartitions("group")
    return partitioned_df.mapInArrow(
        find_partition_runs, "group long, column long, digest binary, span long"
    )


def _merge_spans(packed_spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their start and end offsets."""
    packed_spans = np.sort(packed_spans)
    starts = packed_spans >> _SPAN_OFFSET_BITS
    ends = np.maximum.accumulate(packed_spans & 2**_SPAN_OFFSET_BITS - 1)
    has_gap = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [ends[:-1][has_gap], ends[-1:]]
    )


def _merge_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        merged_spans = (
            _merge_spans(spans.values.to_numpy()) for spans in batch["spans"]
        )
        starts, ends = (
            to_list_array(offsets, np.int32) for offsets in zip(*merged_spans)
        )
        yield pa.record_batch({"key": batch["key"], "start": starts, "end": ends})


@stored_as("repeated-spans")
def _find_repeated_spans(
    texts: DataFrame, windows: ByteWindowSpec, max_group: int
) -> DataFrame:
    """Return the `start` and `end` offsets of the maximal repeated byte spans for each `key` that has any."""
    pieces_df = _extract_pieces(
        texts.join(_find_repeated_anchors(texts, windows), "key"), windows
    )
    pieces_df = _split_oversized_groups(pieces_df, windows, max_group)
    runs_df = pieces_df.join(
        store(_find_repeated_runs(pieces_df, windows), "repeated-runs"),
        _PIECE_KEY_COLUMNS,
    )
    absolute_spans = transform(
        "starts", lambda start: start * _PACKED_SPAN_INCREMENT + col("span")
    )
    unmerged_df = runs_df.groupBy("key").agg(
        flatten(collect_set(absolute_spans)).alias("spans")
    )
    return unmerged_df.mapInArrow(
        _merge_span_batches, f"key {KEY_TYPE}, start array<int>, end array<int>"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted `spans` from `text`. Casting between binary and string preserves the bytes."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


def remove_repeated_substrings(
    documents_df: DataFrame, length: int = 400, max_group: int = 4096
) -> DataFrame:
    """Remove repeated substrings of at least `length` bytes from each document.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`) and the `kept` bytes per row.
    A byte is removed if it falls in a window of `length` UTF-8 bytes that also occurs at another position, in the
    same text or another, including overlaps. All occurrences are removed, so no copy of a duplicate row's text is
    retained. Texts shorter than `length` are unchanged. `kept` is binary because a removal may split a multi-byte
    character. No task holds more than `max_group` pieces of a group.
    """
    windows = ByteWindowSpec(length)
    if (
        length < 1
        or windows.width > MAX_COLUMNS
        or not 1 <= max_group <= MAX_STRINGS - _COLLECTION_STRINGS
    ):
        raise ValueError("length or max_group is out of range")
    texts = to_keyed_bytes(documents_df)
    spans = coalesce(arrays_zip("start", "end"), array())
    deduplicated_text = bind(
        col("text"), lambda text: _remove_spans(text, col("spans"))
    )
    with_spans_df = texts.join(
        _find_repeated_spans(texts, windows, max_group), "key", "left"
    ).withColumn("spans", spans)
    return with_spans_df.select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        deduplicated_text.alias("kept"),
    )
