"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each task splits its documents into words and packs them into blocks. A block is one row holding the distinct words
of several megabytes of text, plus each document as a list of word indices. Spark then folds the ranked merges over
the bytes of every distinct word, looking pairs up in a constant rank map, and reassembles the documents. Words are
deduplicated per block rather than across the corpus, which repeats some work but avoids a shuffle.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from hashlib import sha256
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from careledger.llm.arrays import iter_values, iter_blocks
from careledger.llm.corpus import bind, limit_arrow_batch_size, text_bytes
from careledger.llm.token_counts import find_merged_boundaries
from careledger.llm.vocabularies import SPLIT_PATTERN, make_word_splitter
from careledger.runtime import create_literal_df

MAX_FOLD_WORD_BYTES = 256

# During the fold, each piece is an integer with three bit fields: the rank of merging it with the next piece,
# its byte offset, and its token id. The minimum is therefore the leftmost merge with the lowest rank.
_FIELD_BITS = 20
_NULL_SENTINEL = 2**_FIELD_BITS - 1
_RANK_SHIFT = 2 * _FIELD_BITS
_BUCKET_STRIDE = 40_503
# A distinct word or a document takes about as much memory as this many word indices.
_NUMBERS_PER_ENTRY = 16
# A block's documents are reassembled one group at a time to limit the number of boxed ids in memory.
_WORDS_PER_DOCUMENT_GROUP = 2**18
_BLOCK_SCHEMA = (
    "words array<array<int>>, long_words array<array<int>>, "
    "sheaves array<array<struct<doc_id: long, words: array<int>>>>"
)


def _with_lookup_array(
    rows: DataFrame,
    name: str,
    entries: list,
    source_type: str,
    target_type: str | None = None,
) -> DataFrame:
    """Add a large constant array as a scalar subquery, so it is sent once per task and stays out of the plan string."""
    lookup_df = create_literal_df(
        rows.sparkSession, [(entries,)], f"entries {source_type}"
    )
    return rows.withColumn(
        name, lookup_df.select(col("entries").cast(target_type or source_type)).scalar()
    )


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    return find_merged_boundaries(word, lambda pair: ranks.get(pair[0] + pair[1]))


def _build_rank_map(ranks: Mapping[bytes, int]) -> list[list[tuple[int, int]] | None]:
    """Map each mergeable pair of token ids to its rank, using hash buckets because Spark scans maps linearly.

    The bucket count is a power of two greater than every id, so the left id is a unique key within a bucket.
    When a piece is formed, no merge has crossed its boundaries, so it always comes from the same pair.
    """
    buckets: list[list[tuple[int, int]]] = [
        [] for _ in range(2 ** max(ranks.values()).bit_length())
    ]
    for piece, rank in ranks.items():
        boundaries = _merge_with_heap(piece, ranks)
        if boundaries and len(boundaries) == len(piece) - 1:
            left_id = ranks[piece[: boundaries[-1]]]
            right_id = ranks[piece[boundaries[-1] :]]
            buckets[(left_id * _BUCKET_STRIDE ^ right_id) % len(buckets)].append(
                (left_id, rank)
            )
    return [bucket or None for bucket in buckets]


def _build_byte_piece_table(ranks: Mapping[bytes, int]) -> list[list[int]]:
    """Build the lookup table of initial packed pieces, indexed by byte and next byte (256 at the end of a word)."""
    single_bytes = [bytes([byte]) for byte in range(256)]
    merge_ranks = (
        [
            *(ranks.get(left + right, _NULL_SENTINEL) for right in single_bytes),
            _NULL_SENTINEL,
        ]
        for left in single_bytes
    )
    return [
        [rank << _RANK_SHIFT | ranks[left] for rank in row]
        for left, row in zip(single_bytes, merge_ranks)
    ]


def _encode_word(
    word: Column, byte_pieces: Column, rank_map: Column, num_buckets: int
) -> Column:
    """Encode a word's byte array as token ids. Each iteration applies the next merge, if there is one."""
    id_mask, offset_mask, non_rank_mask, no_merge = (
        lit(bits).cast("long")
        for bits in (
            _NULL_SENTINEL,
            _NULL_SENTINEL << _FIELD_BITS,
            2**_RANK_SHIFT - 1,
            _NULL_SENTINEL << _RANK_SHIFT,
        )
    )

    def lookup_rank_bits(left_id: Column, right_id: Column) -> Column:
        bucket = (
            (left_id * _BUCKET_STRIDE).bitwiseXOR(right_id).bitwiseAND(num_buckets - 1)
        )
        return coalesce(shiftleft(rank_map[bucket][left_id], _RANK_SHIFT), no_merge)

    def merge_pair(pieces: Column, right_index: Column) -> Column:
        """Merge the piece at `right_index` into the preceding piece."""
        merged_id = shiftright(element_at(pieces, right_index), _RANK_SHIFT)
        next_id = get(pieces, right_index + 1).bitwiseAND(id_mask)

        def update_piece(piece: Column, index: Column) -> Column:
            new_id = shiftright(piece, _RANK_SHIFT)
            merged_piece = (
                lookup_rank_bits(new_id, next_id)
                .bitwiseOR(piece.bitwiseAND(offset_mask))
                .bitwiseOR(new_id)
            )
            previous_piece = lookup_rank_bits(
                piece.bitwiseAND(id_mask), merged_id
            ).bitwiseOR(piece.bitwiseAND(non_rank_mask))
            distance = right_index - index
            return (
                when((index >= right_index) | (distance > 2), piece)
                .when(distance == 1, merged_piece)
                .otherwise(previous_piece)
            )

        return transform(array_remove(pieces, pieces[right_index]), update_piece)

    def apply_next_merge(pieces: Column, _: Column) -> Column:
        min_piece = array_min(pieces)
        merged_pieces = bind(
            array_position(pieces, min_piece).cast("int"),
            lambda right_index: merge_pair(pieces, right_index),
        )
        return when(min_piece >= no_merge, pieces).otherwise(merged_pieces)

    def init_piece(byte: Column, index: Column) -> Column:
        return byte_pieces[byte][coalesce(get(word, index + 1), lit(256))].bitwiseOR(
            shiftleft(index, _FIELD_BITS)
        )

    def extract_ids(pieces: Column) -> Column:
        return transform(pieces, lambda piece: piece.bitwiseAND(id_mask).cast("int"))

    return aggregate(
        array_repeat(lit(0), size(word) - 1),
        transform(word, init_piece),
        apply_next_merge,
        extract_ids,
    )


def _encode_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a long word by applying the same merges with a heap, since the fold takes quadratic time."""
    boundaries = sorted(
        set(range(len(word) + 1)).difference(_merge_with_heap(word, ranks))
    )
    return [ranks[word[start:end]] for start, end in pairwise(boundaries)]


def _list_array_from_sizes(values: Sequence, sizes: Iterable[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.fromiter(accumulate(sizes, initial=0), np.int32), values
    )


def _pack_next_block(
    rows: Iterator[tuple], pattern: str, ranks: Mapping[bytes, int], block_words: int
) -> pa.RecordBatch | None:
    """Consume and pack the next block from `rows`. Each text is kept in memory only as word indices."""
    split = make_word_splitter(pattern)
    word_to_index: dict[str, int] = defaultdict(count().__next__)
    doc_ids, sizes, word_indices = [], [], array("i")
    for doc_id, text in rows:
        doc_word_indices = list(
            map(word_to_index.__getitem__, split(text.decode(errors="replace")))
        )
        doc_ids.append(doc_id)
        sizes.append(len(doc_word_indices))
        word_indices.fromlist(doc_word_indices)
        if (
            len(word_indices) >= block_words
            or max(len(word_to_index), len(doc_ids)) * _NUMBERS_PER_ENTRY >= block_words
        ):
            break
    if not doc_ids:
        return None
    # Pop the entries so that each string is freed as soon as it is encoded.
    words = [word_to_index.popitem()[0].encode() for _ in range(len(word_to_index))][
        ::-1
    ]
    packed_docs = pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "words": _list_array_from_sizes(np.asarray(word_indices), sizes),
        }
    )
    block = {
        "words": _list_array_from_sizes(
            np.frombuffer(b"".join(words), np.uint8).astype(np.int32), map(len, words)
        ),
        "long_words": pa.array(
            [
                (
                    _encode_long_word(word, ranks)
                    if len(word) > MAX_FOLD_WORD_BYTES
                    else None
                )
                for word in words
            ],
            pa.list_(pa.int32()),
        ),
        "sheaves": _list_array_from_sizes(
            packed_docs.to_struct_array(),
            map(len, iter_blocks(sizes, int, _WORDS_PER_DOCUMENT_GROUP)),
        ),
    }
    return pa.record_batch(
        {
            name: _list_array_from_sizes(column, [len(column)])
            for name, column in block.items()
        }
    )


def encode_documents(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_words: int = 6_000_000,
) -> DataFrame:
    """Return each row's `doc_id` and the `token_ids` of its full text, encoding each match of `pattern` separately.

    Merges with equal rank are applied left to right. Special tokens are treated as ordinary text, and a null or
    empty text produces no token ids.
    """
    if max(ranks.values()) >= _NULL_SENTINEL or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"expected a rank for every single byte, and ranks below {_NULL_SENTINEL:,}"
        )
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(dict(ranks))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(iter_values(batch["doc_id"]), iter_values(batch["text"]))
        )
        return iter(
            partial(
                _pack_next_block, rows, pattern, broadcast_ranks.value, block_words
            ),
            None,
        )

    def assemble_document(document: Column) -> Column:
        token_ids = flatten(
            transform(document["words"], lambda word_index: col("encoded")[word_index])
        )
        return struct(document["doc_id"].alias("doc_id"), token_ids.alias("token_ids"))

    texts = limit_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    )
    blocks = _with_lookup_array(
        texts.mapInArrow(pack_blocks, _BLOCK_SCHEMA),
        "byte_pieces",
        _build_byte_piece_table(ranks),
        "array<array<long>>",
    )
    rank_map = _build_rank_map(ranks)
    blocks = _with_lookup_array(blocks, "rank_map", rank_map, "array<map<long, long>>")
    lookup_args = col("byte_pieces"), col("rank_map"), len(rank_map)
    encoded = zip_with(
        "words",
        "long_words",
        lambda word, precomputed_ids: coalesce(
            precomputed_ids, _encode_word(word, *lookup_args)
        ),
    )
    document_groups = blocks.withColumn("encoded", encoded).select(
        "encoded", explode("sheaves").alias("sheaf")
    )
    return document_groups.select(inline(transform("sheaf", assemble_document)))


def with_decoded(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from `token_ids`. A null array decodes to null."""
    id_to_piece = {rank: piece for piece, rank in ranks.items()}
    pieces = [
        id_to_piece.get(token_id, b"") for token_id in range(max(id_to_piece) + 1)
    ]
    # Casts between binary and string preserve the bytes, so pieces may end in the middle of a character.
    with_pieces = _with_lookup_array(
        encoded, "decoded", pieces, "array<binary>", "array<string>"
    )
    decoded_pieces = transform("token_ids", lambda token_id: col("decoded")[token_id])
    return with_pieces.withColumn(
        "decoded", array_join(decoded_pieces, "").cast("binary")
    )


def ids_digest(token_ids: Column | str) -> Column:
    """Return the SHA-256 of non-null token ids as little-endian uint32, the format training data loaders use."""

    def digest(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    return arrow_udf(digest, "string")(token_ids)
