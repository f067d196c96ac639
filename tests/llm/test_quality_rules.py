import random
from collections import Counter

from careledger.llm.quality_rules import Rule, apply_rules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    random_words,
    random_prose,
    collect_sorted,
    split_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(["a ", "b ", "A\n", "#|", " \n", "\r\n"], k=rng.randint(3, 120))
        )
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        "la " * 100_000,
        random_prose(rng, 50_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    actual = collect_sorted(
        apply_rules(make_documents(spark, rows)), "doc_id", *BASE_COUNTS
    )
    assert actual == sort_rows(
        (doc_id, *reference_base_counts(text)) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_own_violation(spark):
    rng = random.Random(2)
    phrase = "one two three four five"
    # Synthetic texts, most deliberately corrupted, paired with the rules they should fail.
    cases = [
        (random_prose(rng, 10), []),
        (f"{phrase} {random_prose(rng, 40)} {phrase}", []),
        (f"{phrase} {random_prose(rng, 39)} {phrase}", ["repeated_phrases"]),
        (random_prose(rng, 9), ["too_short"]),
        (None, ["too_short"]),
        (" ".join(word * 5 for word in random_words(rng, 20)), ["word_length"]),
        (random_prose(rng, 20) + " ###", ["symbols"]),
        (" ".join(f"{word}123456" for word in random_words(rng, 20)), ["few_letters"]),
        (random_prose(rng, 60).upper(), ["capitals"]),
        (" ".join(random_words(rng, 50, "qxzjk")), ["few_stop_words"]),
        (
            "\nmenu\nmenu\nmenu\n".join(random_prose(rng, 12) for _ in range(4)),
            ["repeated_lines"],
        ),
        ("\n".join(f" - {random_prose(rng, 8)}" for _ in range(4)), ["bullet_lines"]),
        ("\n".join(f"{random_prose(rng, 8)}..." for _ in range(4)), ["ellipsis_lines"]),
    ]
    actual_df = apply_rules(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]
    assert collect_sorted(actual_df, "doc_id", "broken_rules", "kept") == expected


def test_custom_rules_run_without_shuffle_or_python_udf(spark, capsys):
    rules = [Rule("too_long", "n_words", highest=1)]
    valid_df = apply_rules(
        make_documents(spark, [(1, "one"), (2, "one two")]), rules
    ).filter("kept")
    valid_df.explain()
    plan = capsys.readouterr().out
    assert (
        collect_sorted(valid_df, "doc_id") == [(1,)]
        and "Exchange" not in plan
        and "Python" not in plan
    )
    assert apply_rules(make_documents(spark, [])).isEmpty()
