import random
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from careledger.llm.__main__ import main
from careledger.llm.corpus import store
from careledger.runtime import create_literal_df
from tests.llm.test_quality_model import LABELS, make_labelled_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    random_prose,
    collect_sorted,
)

COLUMNS = "lang string, source string, n_chars long"
FOOTER = "share this page with the world"


@pytest.fixture
def corpus_dir(spark, tmp_path):
    """Write a corpus of quality-labelled texts (some with a footer), edge cases and two near-duplicate clusters."""
    rng = random.Random(5)
    labelled_texts = make_labelled_texts(90)
    texts = {
        doc_id: text + f"\n{FOOTER}" * (doc_id % 6 == 1)
        for doc_id, (text, _) in enumerate(labelled_texts)
    }
    original = random_prose(rng, 150)
    paragraph = random_prose(rng, 120)
    texts |= {100: original, 101: original, 102: original + " postscript"}
    texts |= {
        110 + i: f"{paragraph}\n{word}" for i, word in enumerate(random_words(rng, 8))
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in texts.items()
    ]
    rows += [rows[2], (None, random_prose(rng, 80), None, None, None)]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=200)
    ]
    make_documents(spark, rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(
        spark, enumerate(label for _, label in labelled_texts), LABELS
    ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(run_stage(spark, stage_dfs[-1], corpus_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, cleaned, deduplicated, mixed = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )

    def get_non_edge_case_ids(rows):
        return [doc_id for doc_id, _ in rows if doc_id is None or doc_id < 200]

    high_quality_ids = [doc_id for doc_id in range(90) if doc_id % 3]
    assert (
        get_non_edge_case_ids(filtered)
        == get_non_edge_case_ids(cleaned)
        == [*sorted([*high_quality_ids, 2]), 100, 101, 102, *range(110, 118), None]
    )
    assert [doc_id for doc_id, text in cleaned if FOOTER in text] == [1]
    assert [
        len(text.split()) for doc_id, text in cleaned if doc_id in range(110, 118)
    ] == [121] + [1] * 7
    assert get_non_edge_case_ids(deduplicated) == [
        *high_quality_ids,
        100,
        *range(110, 118),
        None,
    ]
    assert set(mixed) < set(deduplicated) and 1 < max(Counter(mixed).values()) <= 3
    expected_digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    ]
    assert collect_sorted(stage_dfs[-1], "doc_id", "decoded_sha256") == expected_digests
    assert collect_sorted(corpus_pipeline.run(spark, corpus_dir)) == collect_sorted(
        stage_dfs[-1]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_documents(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_saves_query_result(spark, corpus_dir):
    main(
        [
            "quality_rule_verdicts",
            "--data",
            corpus_dir,
            "--save",
            f"{corpus_dir}/verdicts",
        ]
    )
    saved_df, source_df = (
        spark.read.parquet(f"{corpus_dir}/{name}")
        for name in ("verdicts", "documents.parquet")
    )
    assert collect_sorted(saved_df, "doc_id") == collect_sorted(source_df, "doc_id")
