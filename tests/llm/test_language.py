import math
import random
from collections import Counter, defaultdict

import pytest

from careledger.llm.language import fit_language_models, identify_languages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    random_words,
    collect_sorted,
)

# Alphabets of three synthetic languages.
LETTERS = {"aa": "aeioklmn", "bb": "aeiorstü", "cc": "aekrабвг"}


def sample(rng, language, n_words):
    return " ".join(random_words(rng, n_words, LETTERS[language]))


def steps(text, order):
    data = b"\n" * order + text.encode()
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def reference_ppm_bits(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusions."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        step for training_text in training_texts for step in steps(training_text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for (context, byte), frequency in Counter(steps(text, order)).items():
        excluded = set()
        for byte_counts in filter(
            None, (context_counts.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += frequency * math.log2(
                total / (byte_counts[byte] or len(byte_counts))
            )
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += frequency * math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_predicts_language_with_shortest_reference_code_length(spark, order):
    rng = random.Random(1)
    texts_by_language = {
        language: [sample(rng, language, 60) for _ in range(5)] for language in LETTERS
    }
    labelled_rows = [
        (None, text, language)
        for language, texts in texts_by_language.items()
        for text in [*texts, None, ""]
    ]
    models = fit_language_models(
        make_documents(spark, [*labelled_rows, (1, "unlabelled", None)], "lang string"),
        order,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(sample(rng, language, 8) for language in LETTERS),
        "kaleo " * (200_000 if order == 3 else 1),
    ]
    rows = sort_rows([*enumerate(texts), (3, "one"), (None, "no id")])
    for (_, text), (_, *actual) in zip(
        rows,
        collect_sorted(identify_languages(make_documents(spark, rows), models)),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            bits = {
                language: reference_ppm_bits(training_texts, text, order)
                for language, training_texts in texts_by_language.items()
            }
            best_language = min(bits, key=bits.get)
            posterior = 1 / sum(
                2 ** (bits[best_language] - code_length)
                for code_length in bits.values()
            )
            assert actual == [
                best_language,
                pytest.approx(posterior),
                pytest.approx(bits[best_language]),
            ]
        else:
            assert actual == ["und", 0.0, None]


def test_models_respect_max_grams_and_still_identify_languages(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, sample(rng, language, 300), language)
        for doc_id, language in enumerate(list(LETTERS) * 20)
    ]
    models = fit_language_models(
        make_documents(spark, rows[:45], "lang string"), max_grams=3000
    )
    assert all(100 < len(ngrams) <= 1000 for ngrams, _ in models.counts.values())
    predictions_df = identify_languages(
        make_documents(spark, rows[45:], "lang string"), models
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, language) for doc_id, _, language in rows[45:]
    ]


@pytest.mark.parametrize(("order", "max_grams"), [(0, 1), (3, 60), (6, 600)])
def test_small_max_grams_does_not_change_code_lengths(spark, order, max_grams):
    rng = random.Random(3)
    labelled_rows = [
        (None, sample(rng, language, 200), language) for language in LETTERS
    ]
    duplicate_text_row = (None, labelled_rows[0][1], "zz")
    training_df = make_documents(
        spark, [*labelled_rows, duplicate_text_row], "lang string"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(sample(rng, language, 8) for language in LETTERS),
        duplicate_text_row[1],
        "kaleo " * 200_000,
    ]
    df = make_documents(
        spark, [*enumerate(texts), (3, "one"), (3, "another"), (None, "no id")]
    )
    expected = collect_sorted(
        identify_languages(df, fit_language_models(training_df, order))
    )
    actual = collect_sorted(
        identify_languages(df, fit_language_models(training_df, order, max_grams))
    )
    for row, (doc_id, language, score, bits) in zip(actual, expected, strict=True):
        assert row == (
            doc_id,
            language,
            pytest.approx(score),
            bits and pytest.approx(bits, rel=1e-9),
        )


def test_breaks_ties_by_language_sort_order(spark):
    df = make_documents(spark, [(1, "same", "zz"), (2, "same", "aa")], "lang string")
    predictions_df = identify_languages(df, fit_language_models(df))
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "score") == [
        (1, "aa", 0.5),
        (2, "aa", 0.5),
    ]


def test_handles_empty_training_data_and_empty_input(spark):
    empty_df = make_documents(spark, [], "lang string")
    models = fit_language_models(empty_df)
    assert identify_languages(empty_df, models).isEmpty()
    assert collect_sorted(
        identify_languages(make_documents(spark, [(1, "text")]), models)
    ) == [(1, "und", 0.0, None)]
