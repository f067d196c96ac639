"""Readers for byte-level BPE vocabulary files. Vocabularies are read once and sent to the executors."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import regex

# Pre-tokenization pattern that byte-level BPE tokenizers use to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class MergeTable(NamedTuple):
    """BPE merge ranks by token pair, and the special strings that are always encoded as a single token."""

    ranks: dict[tuple[bytes, bytes], int]
    special_strings: tuple[str, ...] = ()
    pattern: str = SPLIT_PATTERN


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    # By default `regex` releases the GIL for every match, which accounts for a third of its runtime.
    return partial(regex.compile(pattern).findall, concurrent=False)


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a token-to-rank mapping. The rank is also the token ID."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the placeholder code points in JSON vocabularies back to bytes.

    Visible Latin-1 bytes are encoded as themselves; the rest are assigned consecutive code points from U+0100.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


def read_merges(path: Path | str) -> MergeTable:
    """Read byte-level BPE merges from a `tokenizers` JSON file, rejecting tokenizers that need extra processing."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    char_to_byte = _build_char_to_byte_map()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    byte_pairs = (
        tuple(part.translate(char_to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    )
    return MergeTable(
        {pair: rank for rank, pair in enumerate(byte_pairs)},
        tuple(token["content"] for token in added_tokens),
    )
