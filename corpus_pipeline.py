"""Corpus pipeline: quality filtering, boilerplate and near-duplicate removal, source mixing, and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from careledger.llm.bpe_codec import encode_documents, with_decoded
from careledger.llm.corpus import (
    held_out,
    read_documents,
    read_labels,
    store,
    stored_as,
)
from careledger.llm.line_templates import drop_recurring_lines
from careledger.llm.mixing import mix_sources, cyclic_weights
from careledger.llm.near_duplicates import drop_near_duplicates
from careledger.llm.quality_model import (
    compute_document_statistics,
    fit_quality_model,
    keep_good_documents,
)
from careledger.llm.queries import ENCODING_VOCABULARY, SOURCE_WEIGHTS
from careledger.llm.vocabularies import read_ranks, vocabulary_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the `labels` table in `sf_dir` and keep the documents it accepts."""
    train_labels_df = read_labels(spark, sf_dir).filter(~held_out())
    return keep_good_documents(
        docs, fit_quality_model(compute_document_statistics(docs), train_labels_df)
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop recurring lines from all but their first text, so large near-duplicate clusters are not removed entirely."""
    return drop_recurring_lines(docs, keep_first=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster connected by a five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to match weights that cycle through 5, 2, 1. Copies keep their `doc_id`."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded bytes."""
    ranks = read_ranks(vocabulary_path(ENCODING_VOCABULARY))
    round_trip_df = with_decoded(encode_documents(docs, ranks), ranks)
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return round_trip_df.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


@stored_as("tokens")
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory.

    Only the final output is retained.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
