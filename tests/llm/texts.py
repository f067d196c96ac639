"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careledger.runtime import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "two  Words\n\n",
    "1234 5678",
    "non breaking and\x1cother\x85spaces here ",
    "naïve Straße ΣΊΣΥΦΟΣ İstanbul 東京タワー 🙂🙃 é",
    "nul\x00byte it's we'll I'M <|endoftext|> a<|endoftext|><|endoftext|>b <|endof",
    "trailing spaces   \n  \n   indented\r\nwindows",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key document node other size count copies score kept spans anchors numbers lines line tokens words "
    "statistics fingerprint content weight target name col n_words n_tokens template"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with doc_id, text, any `extra_schema` fields and the CONFLICTING_COLUMN_NAMES columns."""
    df = create_literal_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    )
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate random text in which every fourth word is an English stop word."""
    words = random_words(rng, count)
    return " ".join(
        rng.choice(["the", "of", "and", "to"]) if index % 4 == 3 else word
        for index, word in enumerate(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ID with nulls last, breaking ties by the row's repr."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0], repr(row)))
