"""Remove boilerplate lines whose template recurs across documents, using only Spark expressions.

Lines are parsed like log messages, with a fixed-depth parse tree (based on Drain, He et al., 2017):

1. Tokens that are clearly values (containing a digit, `@` or `://`) are masked with wildcards.
2. The token count and the leading tokens determine a leaf. Only lines in the same leaf can share a template.
3. The remaining tokens are the line's fields. Fields shared by similar lines in the leaf are kept, and the
   rest also become wildcards.

In a sequential parser, step 3 depends on input order. Here it is based on frequency counts, so the result is
order-independent, and even a skewed leaf holding a third of all lines is never collected in one task. Leaves,
fields and templates are shuffled as 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from careledger.llm.corpus import (
    bind,
    key_documents,
    row_key,
    store,
    stored_as,
    text_or_empty,
)
from careledger.runtime import broadcast_if_small

WILDCARD = "<*>"

_VALUE_MARKER_PATTERN = r"[0-9@]|://"
_VALUE_TOKEN_PATTERN = rf"(?<!\S)\S*?(?:{_VALUE_MARKER_PATTERN})\S*"


class TemplateTree(NamedTuple):
    """Parse tree configuration.

    Every token after the first `leading_tokens` is a separate field, regardless of line length. A template must keep
    at least the fraction `similarity` of a line's fields; otherwise the line is its own template.
    """

    leading_tokens: int = 2
    similarity: float = 0.5


def _tokenize(line: Column) -> Column:
    return array_remove(split(line, r"\s"), "")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line with `key`, `line_no`, `line`, and the line's hash as `spelling`."""
    texts = documents.select(
        row_key().alias("key"), split(text_or_empty(), "\n").alias("lines")
    )
    lines = texts.select("key", posexplode("lines").alias("line_no", "line")).filter(
        col("line").rlike(r"\S")
    )
    return lines.withColumn("spelling", xxhash64("line"))


def _parse_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add each line's `tokens` with values masked, their hash as `shape`, and the parse tree `leaf`."""
    line = col("line")
    tokens = col("tokens")
    masked = col("masked")
    lines = lines.withColumn(
        "masked",
        when(
            line.rlike(_VALUE_MARKER_PATTERN),
            _tokenize(regexp_replace(line, _VALUE_TOKEN_PATTERN, WILDCARD)),
        ),
    )
    meets_similarity = size(array_remove(masked, WILDCARD)) >= tree.similarity * size(
        masked
    )
    lines = lines.withColumn(
        "tokens",
        when(masked.isNotNull() & meets_similarity, masked).otherwise(_tokenize(line)),
    )
    leaf = xxhash64(size(tokens), F.slice(tokens, 1, tree.leading_tokens))
    return lines.withColumns({"shape": xxhash64(tokens), "leaf": leaf})


@stored_as("line-shapes")
def _shapes_to_compare(
    documents: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the `fields` of each `shape` whose `leaf` contains multiple shapes.

    Most shapes are the only one in their leaf and so share no fields. Tokens are therefore not stored with the lines,
    but re-parsed from one representative line of each shape that needs them.
    """
    leaves = lines.groupBy("leaf").agg(
        (F.min("shape") != F.max("shape")).alias("mixed")
    )
    candidate_lines = lines.join(
        broadcast_if_small(leaves.filter("mixed").select("leaf")), "leaf"
    )
    representative_hashes = broadcast_if_small(
        candidate_lines.groupBy("shape")
        .agg(F.min("spelling").alias("spelling"))
        .select("spelling")
    )
    shapes = _parse_lines(
        _explode_lines(documents)
        .join(representative_hashes, "spelling")
        .select("line")
        .distinct(),
        tree,
    )
    return shapes.select(
        "shape",
        "leaf",
        F.slice("tokens", tree.leading_tokens + 1, size("tokens")).alias("fields"),
    )


@stored_as("templates")
def _extract_templates(shapes: DataFrame, similarity: float) -> DataFrame:
    """Return the `template` of each `shape` that shares enough fields (at least two) with other shapes.

    The least frequent of the required fields gives the cluster size. Fields shared by most of the cluster are
    treated as constants; values that recur only occasionally are not.
    """
    min_shared_fields = greatest(ceil(size("fields") * similarity), lit(2)).cast("int")
    tokens = shapes.withColumn("needed", min_shared_fields).select(
        "*", posexplode("fields").alias("place", "token")
    )
    fields = tokens.select(
        "shape", "needed", xxhash64("leaf", "place", "token").alias("field")
    )
    shared_fields = store(
        fields.groupBy("field").count().filter(col("count") > 1), "shared-fields"
    )
    similar_shapes = (
        fields.join(shared_fields, "field")
        .groupBy("shape", "needed")
        .agg(
            sort_array(collect_list(struct("count", "field")), asc=False).alias(
                "shared"
            )
        )
        .filter(size("shared") >= col("needed"))
    )
    cluster_size = get("shared", col("needed") - 1)["count"]
    constant_fields = F.filter(
        "shared", lambda entry: 2 * entry["count"] > cluster_size
    )
    return similar_shapes.select(
        "shape", xxhash64(sort_array(constant_fields["field"])).alias("template")
    )


@stored_as("line-templates")
def line_templates(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return one row per non-blank line with the document `key`, zero-based `line_no` and `template` id."""
    lines = store(
        _parse_lines(_explode_lines(documents), tree).select(
            "key", "line_no", "spelling", "shape", "leaf"
        ),
        "lines",
    )
    labelled = lines.join(
        _extract_templates(_shapes_to_compare(documents, lines, tree), tree.similarity),
        "shape",
        "left",
    )
    return labelled.select(
        "key", "line_no", coalesce("template", "shape").alias("template")
    )


@stored_as("dropped-lines")
def _find_lines_to_drop(
    documents: DataFrame, min_documents: int, keep_first: bool, tree: TemplateTree
) -> DataFrame:
    """Return the line `numbers` to drop for each affected document `key`."""
    lines = line_templates(documents, tree)
    template_texts = lines.groupBy("template", "key.content").agg(
        F.min("key.doc_id").alias("doc_id")
    )
    first_content_hash = F.min(struct(isnull("doc_id"), "doc_id", "content"))["content"]
    template_stats = template_texts.groupBy("template").agg(
        count("*").alias("texts"), first_content_hash.alias("first_content")
    )
    lines_to_drop = lines.join(
        store(
            template_stats.filter(col("texts") >= min_documents), "recurring-templates"
        ),
        "template",
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(col("key.content") != col("first_content"))
    return lines_to_drop.groupBy("key").agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )


def _clean_documents(
    documents: DataFrame, min_documents: int, keep_first: bool, tree: TemplateTree
) -> DataFrame:
    """Return each `document` with its `dropped_lines` and the cleaned `text`."""

    def remove_lines(all_lines: Column) -> Column:
        remaining_line_numbers = array_except(
            sequence(lit(0), size(all_lines) - 1), "numbers"
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_no: all_lines[line_no]), "\n"
        )

    original_text = col("document.text").cast("string")
    cleaned_text = when(isnull("numbers"), original_text).otherwise(
        bind(split(original_text, "\n"), remove_lines)
    )
    dropped_line_numbers = coalesce("numbers", array().cast("array<int>"))
    joined = key_documents(documents).join(
        _find_lines_to_drop(documents, min_documents, keep_first, tree), "key", "left"
    )
    return joined.select(
        "document",
        cleaned_text.alias("text"),
        dropped_line_numbers.alias("dropped_lines"),
    )


def find_recurring_lines(
    documents: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return each row's `doc_id`, its `text` without recurring lines, and their zero-based numbers as `dropped_lines`.

    A template is recurring if it appears in at least `min_documents` distinct texts. Duplicate rows, exact duplicate
    texts and repeats within a text count once. With `keep_first`, the text with the smallest id keeps the line, so
    no template is removed from the corpus entirely. Blank lines are always kept, and a null text stays null.
    """
    return _clean_documents(documents, min_documents, keep_first, tree).select(
        "document.doc_id", "text", "dropped_lines"
    )


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return the documents cleaned as in `find_recurring_lines`, updating `n_chars` if that column exists.

    Documents left with no words are dropped. Documents that had no words to begin with are kept.
    """
    document = col("document").withField("text", col("text"))
    if "n_chars" in documents.columns:
        document = document.withField("n_chars", length("text").cast("long"))
    cleaned = _clean_documents(documents, min_documents, keep_first, tree)
    retained_documents = cleaned.filter(
        (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    return retained_documents.select(document.alias("document")).select("document.*")
