import random
import struct
from hashlib import sha256

import pytest
import tiktoken
from tokenizers import Tokenizer

from careledger.llm import bpe_codec
from careledger.llm.token_counts import count_tokens, find_merged_boundaries
from careledger.llm.vocabularies import (
    SPLIT_PATTERN,
    read_merges,
    read_ranks,
    vocabulary_path,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    random_prose,
    collect_sorted,
)


def make_edge_case_rows():
    rng = random.Random(1)
    code_points = [
        *range(0x250),
        *range(0x391, 0x3A1),
        *range(0x400, 0x460),
        *range(0x2000, 0x2060),
        *range(0x4E00, 0x4F00),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(map(chr, rng.choices(code_points, k=200))) for _ in range(30)],
        *["".join(rng.choices("ab '\n\ts1.", k=80)) for _ in range(30)],
        *["a" * size for size in (2, 3, 7, 255, 256, 257, 50_000)],
        "".join(rng.choices("abcdefghé", k=20_000)),
        " " * 1000 + "-" * 1000,
        random_prose(rng, 30_000),
    ]
    return [*enumerate(texts), (3, "one"), (3, "same id"), (None, "no id")]


def test_token_ids_match_tiktoken_and_round_trip(spark):
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    rows = make_edge_case_rows()
    tokenizer = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe_codec.encode_documents(
        make_documents(spark, rows).coalesce(2), ranks, block_words=2000
    )
    encoded_df = bpe_codec.with_decoded(encoded_df, ranks).withColumn(
        "digest", bpe_codec.ids_digest("token_ids")
    )
    expected_ids = [tokenizer.encode_ordinary(text or "") for _, text in rows]
    assert collect_sorted(encoded_df) == sort_rows(
        (
            doc_id,
            token_ids,
            (text or "").encode(),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)).hexdigest(),
        )
        for (doc_id, text), token_ids in zip(rows, expected_ids)
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    encoded_df = bpe_codec.encode_documents(
        make_documents(spark, [(1, "abc"), (2, "aaa")]), ranks
    )
    assert collect_sorted(encoded_df) == [(1, [ord("a"), 256]), (2, [258, ord("a")])]
    assert [
        find_merged_boundaries(word, lambda pair: ranks.get(b"".join(pair)))
        for word in (b"abc", b"aaa")
    ] == [[2], [1]]
    assert bpe_codec.encode_documents(make_documents(spark, []), ranks).isEmpty()
    assert collect_sorted(
        bpe_codec.encode_documents(make_documents(spark, [(1, None)]), ranks)
    ) == [(1, [])]


def test_vocabulary_is_not_inlined_in_query_plan(spark, capsys):
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    bpe_codec.with_decoded(
        bpe_codec.encode_documents(make_documents(spark, [(1, "abc")]), ranks), ranks
    ).explain(True)
    assert len(capsys.readouterr().out) < 100_000


def test_pairs_with_same_left_token_never_share_a_bucket():
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    buckets = bpe_codec._build_rank_map(ranks)
    assert len(buckets) > max(ranks.values())
    assert all(
        len(dict(bucket)) == len(bucket) < 12 for bucket in filter(None, buckets)
    )


def test_token_counts_match_huggingface_tokenizer(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(str(path))
    merges = read_merges(path)
    assert collect_sorted(
        count_tokens(make_documents(spark, rows), merges)
    ) == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    )
    assert count_tokens(make_documents(spark, []), merges).isEmpty()


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_merges(vocabulary_path("word_bpe_49k.json"))
