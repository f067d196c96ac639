"""The corpus operators as `(spark, data_dir)` queries over the full `documents` table, one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, length, lit, sha2, size

from careledger.llm import bpe_codec, mixing, quality_model, quality_rules
from careledger.llm.corpus import held_out, read_documents, read_labels
from careledger.llm.language import fit_language_models, identify_languages
from careledger.llm.line_templates import find_recurring_lines
from careledger.llm.near_duplicates import find_near_duplicates
from careledger.llm.repeated_substrings import remove_repeated_substrings
from careledger.llm.token_counts import count_tokens
from careledger.llm.vocabularies import read_merges, read_ranks, vocabulary_path

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and summarize the result for each text."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir), length=400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is high quality, excluding held-out documents from training."""
    document_stats = quality_model.compute_document_statistics(
        read_documents(spark, data_dir)
    )
    model = quality_model.fit_quality_model(
        document_stats, read_labels(spark, data_dir).filter(~held_out())
    )
    scored = document_stats.select(
        "doc_id", held_out().alias("held_out"), model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality_model.ACCEPTANCE_THRESHOLD).cast("int")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_path(ENCODING_VOCABULARY))
    encoded = bpe_codec.encode_documents(read_documents(spark, data_dir), ranks)
    return bpe_codec.with_decoded(encoded, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        bpe_codec.ids_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(read_documents(spark, data_dir), similarity=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with round-robin source weights 5, 2, 1 and at most three copies."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = col("copies") * col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text, excluding held-out documents from training."""
    documents = read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, fit_language_models(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    rule_results = quality_rules.apply_rules(read_documents(spark, data_dir))
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return rule_results.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept"
    )


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template occurs in at least five distinct texts."""
    cleaned = find_recurring_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", size("dropped_lines").cast("long").alias("n_dropped_lines"), "text"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each text and flag texts that exceed the 512-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        read_merges(vocabulary_path(COUNTING_VOCABULARY)),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
