"""Language identification: predict the language whose compression model (`ppm`) encodes a text in the fewest bits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from careledger.llm.arrays import iter_values, iter_blocks, to_list_array
from careledger.llm.corpus import limit_arrow_batch_size, store, stored_as, text_bytes
from careledger.llm.ppm import (
    MAX_ORDER,
    ContextLevel,
    compute_code_lengths,
    build_context_tree,
    grams,
)
from careledger.llm.ppm_tables import ContextTreeTables, gram_bits, build_tree_tables
from careledger.runtime import collect_bounded, run_with_cleanup

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_NGRAMS_PER_BATCH = 2**21
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, bits double"
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "has_letter": pa.bool_(),
        "bits": pa.list_(pa.float64()),
        "gram": pa.int64(),
        "times": pa.int64(),
    }
)


class LanguageModels(NamedTuple):
    """Per-language n-grams of `order` + 1 bytes and their counts.

    If `tree` is set, it holds all counts and `counts` holds only the most frequent n-grams.
    """

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]
    tree: ContextTreeTables | None = None


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield bounded-size blocks of (row index, n-gram chunk) pairs."""
    chunks = (
        (row, chunk)
        for row, text in enumerate(iter_values(texts))
        for chunk in grams(text, order)
    )
    return iter_blocks(chunks, lambda entry: len(entry[1]), _NGRAMS_PER_BATCH)


def _count_ngrams(documents: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].to_pylist()
            for block in _iter_ngram_blocks(batch["text"], order):
                chunks_by_language = defaultdict(list)
                for row, chunk in block:
                    chunks_by_language[languages[row]].append(chunk)
                for language, chunks in chunks_by_language.items():
                    ngrams, counts = np.unique(
                        np.concatenate(chunks), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    texts = limit_arrow_batch_size(documents).select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    counts = texts.dropna(subset="lang").mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _select_top_ngrams(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Select up to `max_per_language` top n-grams per language. Counts are bucketed in steps of about 1% to avoid a sort."""
    bucketed = counts.withColumn("step", floor(log("count") * 100))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("step"))
    )
    top_buckets = (
        bucketed.groupBy("lang", "step")
        .count()
        .withColumn("grams", cumulative_count)
        .where(col("grams") <= max_per_language)
    )
    cutoffs = top_buckets.groupBy("lang").agg(F.min("step").alias("lowest"))
    return (
        bucketed.join(broadcast(cutoffs), "lang")
        .where(col("step") >= col("lowest"))
        .select(*counts.columns)
    )


def fit_language_models(
    documents: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModels:
    """Fit the models by counting the n-grams of every text with a non-null `lang`. No counts are pruned.

    `max_grams` limits how many n-grams are broadcast and does not affect the code lengths. If the models' combined
    n-gram count exceeds it, they stay in shared storage as tables.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def collect_models(counts: DataFrame) -> LanguageModels:
        model_sizes = dict(
            collect_bounded(counts.groupBy("lang").count(), MAX_LANGUAGES, "languages")
        )
        can_broadcast = sum(model_sizes.values()) <= max_grams
        collected = (
            counts
            if can_broadcast
            else _select_top_ngrams(counts, max_grams // len(model_sizes))
        ).toArrow()
        language_tables = (
            (language, collected.filter(pc.equal(collected["lang"], language)))
            for language in model_sizes
        )
        counts_by_language = {
            language: (table["gram"].to_numpy(), table["count"].to_numpy())
            for language, table in language_tables
        }
        return LanguageModels(
            order,
            counts_by_language,
            None if can_broadcast else build_tree_tables(counts, order),
        )

    return run_with_cleanup(
        lambda: store(_count_ngrams(documents, order), "gram-counts"), collect_models
    )


class _NgramBlock:
    """Dictionary-encoded n-gram chunks, where `uses` indexes into the distinct n-grams in `different`.

    Model counts are fixed, so each distinct n-gram only needs to be scored once.
    """

    def __init__(self, entries: list[tuple[int, np.ndarray]]) -> None:
        rows, chunks = zip(*entries)
        self.rows = np.array(rows)
        self.sizes = np.array([*map(len, chunks)])
        encoded = pa.array(np.concatenate(chunks)).dictionary_encode()
        self.different = encoded.dictionary.to_numpy()
        self.uses = encoded.indices.to_numpy().astype(np.intp)

    def charge(self, bits: np.ndarray, code_lengths: Iterable[np.ndarray]) -> None:
        """Accumulate into `bits` by language and row, given each language's `code_lengths` for the distinct n-grams."""
        starts = np.cumsum(self.sizes) - self.sizes
        for totals, lengths in zip(bits, code_lengths):
            np.add.at(
                totals, self.rows, np.add.reduceat(lengths.take(self.uses), starts)
            )

    def tally(
        self, ngram_mask: np.ndarray, row_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Count occurrences (`times`) by `row` and `gram` for the distinct n-grams selected by `ngram_mask`."""
        is_selected = ngram_mask[self.uses]
        rows = np.repeat(row_ids[self.rows], self.sizes)
        occurrences = pa.table(
            {"row": rows[is_selected], "gram": self.different[self.uses[is_selected]]}
        )
        counts = occurrences.group_by(["row", "gram"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        counts = counts.rename_columns({"count_all": "times"})
        return {name: counts[name].to_numpy() for name in counts.column_names}


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array(
        [
            any(map(str.isalpha, text.decode(errors="replace")))
            for text in iter_values(texts)
        ]
    )


def _build_prediction_batch(
    doc_ids: pa.Array, is_determined: np.ndarray, bits: np.ndarray, languages: list[str]
) -> pa.RecordBatch:
    min_bits = bits.min(axis=1)
    columns = {
        "doc_id": doc_ids,
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(
            np.where(is_determined, bits.argmin(axis=1), len(languages))
        ),
        "score": is_determined / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits": pa.array(min_bits, mask=~is_determined),
    }
    return pa.record_batch(columns)


def _identify_in_tasks(texts: DataFrame, models: LanguageModels) -> DataFrame:
    order = models.order
    languages = sorted(models.counts)
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        [models.counts[language] for language in languages]
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = [
            build_context_tree(*counts, order) for counts in broadcast_counts.value
        ] or [[]]
        for batch in filter(len, batches):
            bits = np.zeros((len(trees), len(batch)))
            for block in map(_NgramBlock, _iter_ngram_blocks(batch["text"], order)):
                block.charge(
                    bits,
                    (compute_code_lengths(tree, block.different) for tree in trees),
                )
            yield _build_prediction_batch(
                batch["doc_id"],
                _has_letter(batch["text"]) & bool(languages),
                bits.T,
                languages,
            )

    return texts.mapInArrow(predict_partition, _PREDICTION_SCHEMA)


def _score_top_ngrams(models: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent n-grams, limited to one language's quota, and their code lengths per language.

    Each language's code lengths end with a 0 that is used for all other n-grams.
    """
    ngrams_by_language, counts = zip(*models.counts.values())
    distinct_ngrams, inverse_indices = np.unique(
        np.concatenate(ngrams_by_language), return_inverse=True
    )
    ranked = distinct_ngrams[
        np.argsort(-np.bincount(inverse_indices, np.concatenate(counts)), kind="stable")
    ]
    top_ngrams = models.tree.grams.sparkSession.createDataFrame(
        pa.table({"gram": ranked[: max(map(len, ngrams_by_language))]})
    )
    scored = run_with_cleanup(
        lambda: gram_bits(models.tree, top_ngrams, sorted(models.counts), models.order),
        lambda df: df.toArrow(),
    )
    bits = (
        pc.list_flatten(scored["bits"]).to_numpy().reshape(-1, len(ngrams_by_language))
    )
    return scored["gram"].to_numpy(), np.ascontiguousarray(
        np.pad(bits, [(0, 1), (0, 0)]).T
    )


@stored_as("text-bits")
def _compute_text_code_lengths(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's `doc_id`, `has_letter` and per-language code lengths as `bits`.

    Frequent n-grams are scored from a broadcast lookup table, and the rest through a join.
    """
    order = models.order
    languages = sorted(models.counts)
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        _score_top_ngrams(models)
    )

    def build_partial_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(len(columns["row"]), field.type)
            for field in _PARTIAL_SCORE_SCHEMA
        }
        return pa.record_batch(nulls | columns, schema=_PARTIAL_SCORE_SCHEMA)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_ngrams, top_ngram_bits = broadcast_scores.value
        for batch in filter(len, batches):
            bits = np.zeros((len(languages), len(batch)))
            for block in map(_NgramBlock, _iter_ngram_blocks(batch["text"], order)):
                indices = (
                    pc.index_in(block.different, pa.array(top_ngrams))
                    .fill_null(len(top_ngrams))
                    .to_numpy()
                )
                block.charge(
                    bits,
                    (code_lengths.take(indices) for code_lengths in top_ngram_bits),
                )
                yield build_partial_batch(
                    **block.tally(indices == len(top_ngrams), batch["row"].to_numpy())
                )
            has_letter = _has_letter(batch["text"])
            yield build_partial_batch(
                row=batch["row"],
                doc_id=batch["doc_id"],
                has_letter=has_letter,
                bits=to_list_array(bits.T, float),
            )

    # Materialize the row ids with the partial scores before they are read, so task retries cannot make them inconsistent.
    texts_with_ids = texts.withColumn("row", monotonically_increasing_id())
    partial_scores = store(
        texts_with_ids.mapInArrow(
            score_partition, from_arrow_schema(_PARTIAL_SCORE_SCHEMA)
        ),
        "text-parts",
    )
    rare_ngrams = partial_scores.dropna(subset="gram").select("row", "gram", "times")
    rare_ngram_scores = rare_ngrams.join(
        gram_bits(models.tree, rare_ngrams, languages, order), "gram"
    )
    top_ngram_scores = partial_scores.where(isnull("gram")).withColumn("times", lit(1))
    total_bits = array(
        *(F.sum(col("bits")[index] * col("times")) for index in range(len(languages)))
    )
    by_row = top_ngram_scores.unionByName(
        rare_ngram_scores, allowMissingColumns=True
    ).groupBy("row")
    return by_row.agg(
        F.max("doc_id").alias("doc_id"),
        F.max("has_letter").alias("has_letter"),
        total_bits.alias("bits"),
    )


def _identify_by_join(texts: DataFrame, models: LanguageModels) -> DataFrame:
    languages = sorted(models.counts)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bits = batch["bits"].flatten().to_numpy().reshape(-1, len(languages))
            yield _build_prediction_batch(
                batch["doc_id"],
                batch["has_letter"].to_numpy(zero_copy_only=False),
                bits,
                languages,
            )

    return _compute_text_code_lengths(texts, models).mapInArrow(
        predict_partition, _PREDICTION_SCHEMA
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, posterior `score` under a uniform prior, and code length in `bits`.

    Ties go to the first language in code point order. Texts that are null or contain no letters get `und` with a
    score of 0 and null bits, as do all texts if no language was fitted. Texts are never shuffled: if the models are
    stored as tables, only the rarer n-grams are.
    """
    texts = limit_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    )
    return (
        _identify_in_tasks(texts, models)
        if models.tree is None
        else _identify_by_join(texts, models)
    )
