"""Count BPE tokens without materializing them, using a heap and a linked list to apply merges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from careledger.llm.arrays import iter_values
from careledger.llm.corpus import limit_arrow_batch_size, text_bytes
from careledger.llm.vocabularies import MergeTable, make_word_splitter

_WORD_CACHE_SIZE = 2**18


def find_merged_boundaries(
    word: bytes, get_rank: Callable[[tuple[bytes, bytes]], int | None]
) -> list[int]:
    """Return the offsets of the boundaries that BPE merges remove from `word`, in O(n log n) time.

    Tokens form a doubly linked list indexed by offset. The heap orders adjacent pairs by lowest rank, then leftmost
    position. Stale entries, where either token has since been merged, are skipped when popped.
    """
    num_bytes = len(word)
    next_offset = list(range(1, num_bytes + 1))
    prev_offset = list(range(-1, num_bytes))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(num_bytes - 1)
        if (rank := get_rank((word[start : start + 1], word[start + 1 : start + 2])))
        is not None
    ]
    heapify(heap)
    merged_boundaries = []
    while heap:
        _, start, middle, end = heappop(heap)
        if next_offset[start] != middle or next_offset[middle] != end:
            continue
        merged_boundaries.append(middle)
        next_offset[start], next_offset[middle], prev_offset[end] = end, -1, start
        token = word[start:end]
        prev_start = prev_offset[start]
        if (
            prev_start >= 0
            and (rank := get_rank((word[prev_start:start], token))) is not None
        ):
            heappush(heap, (rank, prev_start, start, end))
        if (
            end < num_bytes
            and (rank := get_rank((token, word[end : next_offset[end]]))) is not None
        ):
            heappush(heap, (rank, start, end, next_offset[end]))
    return merged_boundaries


def _make_token_counter(merge_table: MergeTable) -> Callable[[bytes], int]:
    split_words = make_word_splitter(merge_table.pattern)
    get_rank = merge_table.ranks.get
    special_tokens = sorted(merge_table.special_strings, key=len, reverse=True)
    special_token_pattern = regex.compile(
        "|".join(map(regex.escape, special_tokens)) or "(?!)"
    )

    @lru_cache(_WORD_CACHE_SIZE)
    def count_word_tokens(word: str) -> int:
        word_bytes = word.encode()
        return len(word_bytes) - len(find_merged_boundaries(word_bytes, get_rank))

    def count_text_tokens(text: bytes) -> int:
        segments = special_token_pattern.split(text.decode(errors="replace"))
        return (
            len(segments)
            - 1
            + sum(
                sum(map(count_word_tokens, split_words(segment)))
                for segment in segments
            )
        )

    return count_text_tokens


def count_tokens(documents_df: DataFrame, merge_table: MergeTable) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, without a shuffle.

    A word's token count is its byte length minus its number of merges; each task keeps these counts in an LRU cache.
    Special tokens in the text count as one token each, and none are added. Null or empty text has 0 bytes and 0 tokens.
    """
    broadcast_table = documents_df.sparkSession.sparkContext.broadcast(
        (merge_table.ranks, merge_table.special_strings, merge_table.pattern)
    )

    def count_partition_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_text_tokens = _make_token_counter(MergeTable(*broadcast_table.value))
        for texts in batches:
            yield pa.array(map(count_text_tokens, iter_values(texts)), pa.int64())

    return limit_arrow_batch_size(documents_df).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        arrow_udf(count_partition_tokens, "long")(text_bytes()).alias("n_tokens"),
    )
