"""Quality rules: a table of thresholds, compiled into one projection with no shuffle and no UDF."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from careledger.llm.corpus import WORD_PATTERN, bind, text_or_empty, split_words

REPEAT_WINDOW = 5

# The most common function words of English, French, German and Spanish, one language per line.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que sur un une
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
""".split()


class Rule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count `per`, expressed as a percentage.

    Texts with fewer than `from_words` words are too short to evaluate reliably and always pass.
    """

    name: str
    count: str
    per: str | None = None
    lowest: int | None = None
    highest: int | None = None
    from_words: int = 0

    def broken(self) -> Column:
        numerator = col(self.count) * (100 if self.per else 1)
        denominator = col(self.per) if self.per else lit(1)
        too_low = (
            lit(False) if self.lowest is None else numerator < self.lowest * denominator
        )
        too_high = (
            lit(False)
            if self.highest is None
            else numerator > self.highest * denominator
        )
        return (col("n_words") >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", lowest=10),
    Rule("repeated_phrases", "n_repeat_words", "n_words", highest=20),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", lowest=200, highest=1200),
    Rule("symbols", "n_symbols", "n_words", highest=10),
    Rule("few_letters", "n_letters", "word_chars", lowest=60),
    Rule("capitals", "n_capitals", "n_letters", highest=50),
    Rule("few_stop_words", "n_stop_words", "n_words", lowest=3, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", highest=50),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", highest=90),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", highest=30),
)


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind(
            bind(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
    )


def _word_ngrams(tokens: Column) -> Column:
    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (REPEAT_WINDOW - 1), lit(0))
    )
    return transform(
        start_tokens,
        lambda word, start: concat_ws(
            " ", word, *[tokens[start + i] for i in range(1, REPEAT_WINDOW)]
        ),
    )


def _compute_rule_counts(
    text: Column, tokens: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind(_word_ngrams(tokens), _count_repeated_ngram_words),
        "n_letters": length(text) - length(regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(tokens, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: left(ltrim(line), lit(2)).isin("- ", "* ", "• ")
            )
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules against each document.

    Returns `doc_id`, the counts available to rules, the names of any `broken_rules`, and a `kept` flag per row.

    Lines are split on line feeds and counted only if they contain a word. Ratios use integer arithmetic, so a value
    exactly on a bound passes, as does 0/0. All counts of a null or empty text are 0, so it fails `too_short`.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = array(struct(split_words(text).alias("tokens"), lines.alias("lines")))
    # Inlining a one-element array prevents a downstream filter on `kept` from recomputing the counts for each rule.
    counts = inline(
        transform(
            tokenized,
            lambda doc: _compute_rule_counts(
                text, doc["tokens"], doc["lines"], stop_words
            ),
        )
    )
    violations = array_compact(
        array(*[when(rule.broken(), rule.name) for rule in rules]).cast("array<string>")
    )
    rule_results = documents.select("doc_id", counts).withColumn(
        "broken_rules", violations
    )
    return rule_results.withColumn("kept", size("broken_rules") == 0)
