import random

import numpy as np
import pytest

from careledger.llm.quality_model import (
    FourierMap,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    keep_good_documents,
)
from careledger.llm.text_statistics import STATISTICS, compute_text_statistics
from careledger.runtime import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    collect_sorted,
)

LABELS = "doc_id long, quality int"


def make_labelled_texts(count):
    """Generate (text, quality label) pairs, applying one of three synthetic corruptions to every third text."""
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text.split()[0]} " * 90,
    ]
    texts = [random_prose(rng, rng.randint(20, 200)) for _ in range(count)]
    return [
        (text, 1) if i % 3 else (rng.choice(corruptions)(text), 0)
        for i, text in enumerate(texts)
    ]


def test_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, len(STATISTICS)))
    features = FourierMap.draw(
        np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), 40_000, 4.0, seed=1
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 32), abs=0.02
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, levels = fit_isotonic_curve(
        [(0.0, 0, 2), (0.4, 1, 1), (1.8, 1, 3), (2.0, 2, 2)]
    )
    assert knots == pytest.approx([0, 0.55, 1]) and levels == pytest.approx([0, 0.5, 1])


def test_model_matches_ridge_solution_and_classifies_unseen_texts(
    spark, many_partitions
):
    texts, labels = zip(*make_labelled_texts(240))
    df = make_documents(
        spark,
        [
            *enumerate(texts),
            (None, texts[1]),
            (1000, None),
            (1001, " "),
            (239, texts[239]),
        ],
    )
    labels_df = create_literal_df(
        spark,
        [*enumerate(labels[:150]), (1, 1), (200, None), (None, 0), (5000, 0)],
        LABELS,
    )
    model = fit_quality_model(compute_document_statistics(df), labels_df, ridge=0.1)

    features = model.features(
        np.array([compute_text_statistics(text.encode()) for text in texts[:150]])
    )
    gradient = (
        features.T @ (features @ model.weights + model.base_rate - labels[:150])
        + 0.1 * model.weights
    )
    assert gradient == pytest.approx(np.zeros(512), abs=1e-8)
    high_quality_rows = [
        (doc_id, text) for doc_id, text in enumerate(texts) if labels[doc_id]
    ]
    expected_df = make_documents(
        spark, [*high_quality_rows, (None, texts[1]), (239, texts[239])]
    )
    assert collect_sorted(keep_good_documents(df, model)) == collect_sorted(expected_df)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(3, 1)], 1.0), ([(3, 0), (4, 0)], 0.0)]
)
def test_scores_edge_case_texts_with_empty_or_single_class_labels(spark, labels, score):
    statistics_df = compute_document_statistics(
        make_documents(spark, enumerate([*EDGE_CASE_TEXTS, "word " * 200_000]))
    )
    model = fit_quality_model(statistics_df, create_literal_df(spark, labels, LABELS))
    scores = collect_sorted(
        statistics_df.select("doc_id", model.score("statistics").alias("score"))
    )
    assert [actual for _, actual in scores] == [0.0] * 3 + [score] * 8


def test_empty_input_returns_empty_output(spark):
    df = make_documents(spark, [])
    model = fit_quality_model(
        compute_document_statistics(df), create_literal_df(spark, [(1, 1)], LABELS)
    )
    assert keep_good_documents(df, model).isEmpty()
