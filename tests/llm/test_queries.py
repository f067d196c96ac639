"""Test the corpus queries on the test dataset against brute-force references and held-out labels."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, explode, split

from careledger.llm import queries
from careledger.llm.corpus import read_documents, read_labels
from tests.llm import test_near_duplicates, test_quality_rules, test_repeated_substrings
from tests.llm.texts import collect_sorted, split_words


@pytest.fixture(scope="module")
def corpus_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, corpus_dir):
    return collect_sorted(read_documents(spark, corpus_dir), "doc_id", "text")


def test_substring_dedup_digests_match_brute_force(spark, corpus_dir, texts):
    assert collect_sorted(queries.repeated_substrings(spark, corpus_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in test_repeated_substrings.brute_force_substring_dedup(
            texts, 400
        )
    ]


def test_near_duplicate_groups(spark, corpus_dir, texts):
    assert collect_sorted(
        queries.near_duplicate_groups(spark, corpus_dir)
    ) == test_near_duplicates.brute_force_near_duplicates(texts, 85)


def test_quality_rule_verdicts(spark, corpus_dir, texts):
    actual_df = queries.quality_rule_verdicts(spark, corpus_dir)
    expected_counts = [
        (doc_id, *test_quality_rules.reference_base_counts(text))
        for doc_id, text in texts
    ]
    assert collect_sorted(actual_df.drop("kept")) == [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected_counts
    ]
    labelled_df = actual_df.join(read_labels(spark, corpus_dir), "doc_id")
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.9
    )


def test_bpe_round_trip_and_token_counts(spark, corpus_dir, texts):
    decoded_digests = collect_sorted(
        queries.bpe_round_trip(spark, corpus_dir), "doc_id", "decoded_sha256"
    )
    assert decoded_digests == [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    token_counts = collect_sorted(queries.token_counts(spark, corpus_dir))
    assert len(token_counts) == len(texts) and all(
        0 < n_tokens <= size and exceeds_limit == (n_tokens > 512)
        for _, size, n_tokens, exceeds_limit in token_counts
    )


def test_source_mix_approximately_preserves_total_word_count(spark, corpus_dir, texts):
    mix = collect_sorted(
        queries.source_mix(spark, corpus_dir), "doc_id", "size", "taken"
    )
    assert [size for _, size, _ in mix] == [len(split_words(text)) for _, text in texts]
    assert sum(sampled_size for *_, sampled_size in mix) == pytest.approx(
        sum(size for _, size, _ in mix), rel=0.1
    )
    assert all(sampled_size <= 3 * size for _, size, sampled_size in mix)


def test_remaining_lines_occur_in_fewer_than_five_distinct_texts(spark, corpus_dir):
    def get_max_line_frequency(df):
        lines_df = (
            df.select("text")
            .distinct()
            .select(explode(array_distinct(split("text", "\n"))))
        )
        return (
            lines_df.filter("trim(col) != ''")
            .groupBy("col")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert (
        get_max_line_frequency(queries.recurring_lines(spark, corpus_dir))
        < 5
        < get_max_line_frequency(read_documents(spark, corpus_dir))
    )


def test_held_out_accuracy_of_both_classifiers(spark, training_dir):
    def compute_accuracy(df, prediction_col, label_col):
        return (
            df.filter("held_out")
            .agg(avg((col(prediction_col) == col(label_col)).cast("int")))
            .first()[0]
        )

    quality_df = queries.quality_scores(spark, training_dir).join(
        read_labels(spark, training_dir), "doc_id"
    )
    language_df = queries.language_predictions(spark, training_dir).join(
        read_documents(spark, training_dir), "doc_id"
    )
    assert (
        compute_accuracy(quality_df, "predicted", "quality") >= 0.97
        and compute_accuracy(language_df, "lang_pred", "lang") >= 0.97
    )
