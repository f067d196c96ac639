"""Topic-independent, document-level text statistics used as features by the quality model."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from careledger.llm.arrays import iter_values, to_list_array
from careledger.llm.corpus import text_bytes
from careledger.llm.shingles import build_shingle_set, hash_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in _BYTE_CLASSES.values()
    ],
    float,
)

STATISTICS = (
    "log_words",
    "shortness",
    "log_word_length",
    "log_line_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    *_BYTE_CLASSES,
)


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute the features in STATISTICS. All but the first four are fractions; all are 0 for a text with no words."""
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return np.zeros(len(STATISTICS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = np.unique(word_hashes, return_counts=True)[1]
    structural_features = [
        np.log1p(len(word_hashes)),
        len(word_hashes) ** -0.5,
        np.log(len(text) / len(word_hashes)),
        np.log(len(word_hashes) / len(lines)),
        len(word_counts) / len(word_hashes),
        word_counts.max() / len(word_hashes),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(word_hashes),
        1 - len(build_shingle_set(word_hashes, 3)) / max(len(word_hashes) - 2, 1),
        1 - len(set(lines)) / len(lines),
    ]
    return np.concatenate(
        [
            structural_features,
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text),
        ]
    )


def text_statistics() -> Column:
    """Return an array column that applies `compute_text_statistics` to each row's `text`."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [compute_text_statistics(text) for text in iter_values(texts)], np.float64
        )

    return arrow_udf(compute_batch_statistics, "array<double>")(text_bytes())


def as_matrix(statistics: pa.ListArray) -> np.ndarray:
    """Convert the statistics to a feature matrix with one row per text."""
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
