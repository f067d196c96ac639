import io
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careledger.llm import column_bwt
from careledger.llm.anchors import ByteWindowSpec
from careledger.llm.repeated_substrings import remove_repeated_substrings
from careledger.runtime import get_checkpoint_dir
from careledger.sources.files import list_dir
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, sort_rows, random_prose

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\x00a\xff"), max_size=8).map(bytes)


def brute_force_substring_dedup(rows, length):
    """Yield (doc_id, size in bytes, removed spans, retained bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removed_mask[start : start + length] = True
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(text)), removed_mask.__getitem__
            )
            if is_removed
        ]
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def assert_equals_brute_force(spark, rows, length, **options):
    actual = remove_repeated_substrings(
        make_documents(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, length))


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(SHORT_BYTE_STRINGS, st.integers(0, 2)), min_size=1, max_size=12)
)
def test_each_index_segment_contains_suffix_order_lcp_and_bwt(strings_with_offsets):
    width = 10
    columns = io.BytesIO()
    index = io.BytesIO()
    column_bwt.write_columns(*zip(*strings_with_offsets), width, columns)
    column_bwt.build_index(
        io.BytesIO(columns.getvalue()), len(strings_with_offsets), index
    )
    matrix = [
        ([0] * offset + [byte + 1 for byte in string] + [0] * width)[:width]
        for string, offset in strings_with_offsets
    ]
    for column, segment in enumerate(
        np.frombuffer(index.getvalue(), column_bwt.SUFFIX).reshape(width, -1)[::-1]
    ):
        order = sorted(range(len(matrix)), key=lambda row: matrix[row][column:])
        lcp = [
            len(os.path.commonprefix([matrix[a][column:], matrix[b][column:]]))
            for a, b in zip(order, order[1:])
        ]
        assert segment.tolist() == list(
            zip(order, [0, *lcp], [([0] + matrix[row])[column] for row in order])
        )


@settings(database=None, deadline=None)
@given(st.lists(SHORT_BYTE_STRINGS, max_size=12).map(b"".join), st.integers(1, 14))
def test_pieces_cover_each_window_once_and_equal_windows_share_anchor_and_column(
    text, length
):
    location_by_window, starts = {}, []
    for anchor, column, start, end in ByteWindowSpec(length).pieces(text).tolist():
        for pos in range(start, end - length + 1):
            starts.append(pos)
            location = (anchor, column + pos - start)
            assert (
                location_by_window.setdefault(text[pos : pos + length], location)
                == location
            )
    assert starts == list(range(len(text) - length + 1))


def test_removes_repeats_at_or_above_minimum_length(spark, many_partitions):
    rng = random.Random(1)
    passage = random_prose(rng, 99)[:400]
    short_passage = random_prose(rng, 99)[:399]
    intra_doc_passage = "é" + random_prose(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{random_prose(rng, 50)}{separator}{passage}{separator}{short_passage}{separator}{random_prose(rng, 70)}"
            for separator in "12"
        ],
        f"{intra_doc_passage} {random_prose(rng, 20)} ĩ{intra_doc_passage[1:]}",
        "a" * 400,
        "b" * 401,
        "ha " * 20_000,
        random_prose(rng, 22_450) + passage + random_prose(rng, 30_000),
    ]
    duplicate_row = (50, random_prose(rng, 100))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, random_prose(rng, 100)),
        (None, passage + "!"),
    ]
    assert_equals_brute_force(spark, rows, 400)
    assert not [
        name
        for name in list_dir(spark, get_checkpoint_dir(spark))
        if name.startswith("suffixes-")
    ]


@pytest.mark.parametrize(("length", "max_group"), [(1, 50), (9, 50), (30, 1)])
def test_splitting_skewed_groups_does_not_change_result(
    spark, many_partitions, length, max_group
):
    rng = random.Random(length)
    original = rng.choices("ab", k=120)
    texts = [
        "".join(
            rng.choice("abé") if rng.random() < 0.08 else letter for letter in original
        )
        for _ in range(40)
    ]
    assert_equals_brute_force(
        spark, list(enumerate([*texts, "z"])), length, max_group=max_group
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_equals_brute_force(spark, rows, 400)
