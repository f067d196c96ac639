import random

from careledger.llm.line_templates import drop_recurring_lines, find_recurring_lines
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    random_words,
    random_prose,
    collect_sorted,
)


def test_removes_only_lines_matching_recurring_templates(spark, many_partitions):
    rng = random.Random(1)
    notice_words = random_words(rng, 60)
    rows, expected = [], []
    for doc_id in [*range(11), None]:
        name, topic, filler = random_words(rng, 3)
        # The email addresses and URLs are synthetic test data.
        lines = [
            ("All  rights reserved." if doc_id else "All rights\treserved. ", False),
            (random_prose(rng, 40), True),
            (
                f"{rng.randrange(999)} people wrote to {name}@example.com via https://example.com/{topic} today",
                False,
            ),
            ("", True),
            (
                f"Posted by {name} in the {topic if doc_id and doc_id > 2 else 'general'} section of our forum",
                False,
            ),
            (f"Posted by {random_prose(rng, 8)}", True),
            (f"It is {filler}", True),
            (f"{rng.random()} {rng.random()} total", True),
            (" ".join([*notice_words[:30], name, *notice_words[30:]]), False),
            (
                (
                    "in five texts"
                    if doc_id in range(5)
                    else "in just four" if doc_id in range(9) else " "
                ),
                doc_id not in range(5),
            ),
        ]
        rows.append((doc_id, "\n".join(line for line, _ in lines)))
        dropped_indices = [i for i, (_, is_kept) in enumerate(lines) if not is_kept]
        expected.append(
            (
                doc_id,
                "\n".join(line for line, is_kept in lines if is_kept),
                dropped_indices,
            )
        )
    duplicate_text = random_prose(rng, 30)
    long_text = "\n".join(random_prose(rng, 12) for _ in range(5000))
    unchanged_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[duplicate_text] * 9,
                "again and again\n" * 9,
                long_text,
            ],
            start=100,
        ),
        *[(200, "my row")] * 9,
    ]
    actual_df = find_recurring_lines(make_documents(spark, rows + unchanged_rows))
    assert collect_sorted(actual_df) == sort_rows(
        expected + [(*row, []) for row in unchanged_rows]
    )


def test_similarity_is_a_token_fraction_at_any_line_length(spark, many_partitions):
    rng = random.Random(2)
    positions_within_limit = {
        42: range(4, 42, 8),
        102: range(2, 102, 2),
        3000: range(5, 3000, 7),
    }
    positions_one_over_limit = {202: [*range(2, 202, 2), 201]}
    templates = [
        (random_words(rng, size), set(positions))
        for size, positions in (
            positions_within_limit | positions_one_over_limit
        ).items()
    ]

    def fill_template(words, variable_positions, value):
        return " ".join(
            value if pos in variable_positions else word
            for pos, word in enumerate(words)
        )

    document_lines = [
        [fill_template(*template, value) for template in templates]
        for value in random_words(rng, 8)
    ]
    rows = [*enumerate(document_lines), *[(0, document_lines[0])] * 9]
    actual_df = find_recurring_lines(
        make_documents(spark, [(doc_id, "\n".join(lines)) for doc_id, lines in rows])
    )
    assert collect_sorted(actual_df) == sort_rows(
        (doc_id, lines[-1], [0, 1, 2]) for doc_id, lines in rows
    )


def test_keep_first_preserves_first_text_and_drops_emptied_documents(spark):
    rows = [
        (None, "menu\nfoo"),
        (2, "menu\nbär"),
        (9, "menu\nbär"),
        (3, "bäz\nmenu"),
        (4, "menu\n"),
        (5, None),
        (6, ""),
    ]
    expected = [
        (None, "foo", 3),
        (2, "menu\nbär", 8),
        (9, "menu\nbär", 8),
        (3, "bäz", 3),
        (5, None, None),
        (6, "", 0),
    ]
    df = make_documents(spark, [(*row, None) for row in rows], "n_chars long")
    cleaned_df = drop_recurring_lines(df, min_documents=3, keep_first=True)
    assert cleaned_df.dtypes == df.dtypes
    assert collect_sorted(cleaned_df) == collect_sorted(
        make_documents(spark, expected, "n_chars long")
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_recurring_lines(make_documents(spark, [])).isEmpty()
