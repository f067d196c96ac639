"""Mix sources to target weights by pivotal sampling (dependent rounding), using only Spark expressions.

A source's target determines the expected number of copies of each of its documents, say 1.4. Every document gets
the integer part. The fractional parts are rounded by pivotal sampling (Deville and Tille, 1998): each step randomly
moves expected word mass between two documents until one is fully selected or rejected, and the other carries the
remainder into the next step. A step preserves both the total and each document's inclusion probability, so a source
misses its target by less than one document. Independent sampling would miss it by the square root of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from careledger.domain import SEED
from careledger.functions.draws import shuffle_key, uniform
from careledger.llm.corpus import (
    key_documents,
    row_key,
    store,
    stored_as,
    text_or_empty,
    split_words,
)
from careledger.operators.ordered import with_row_index

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    return lambda sources: sources.withColumn(
        "weight",
        coalesce(
            *[
                when(col("source").eqNullSafe(name), float(w))
                for name, w in weights.items()
            ],
            lit(0.0),
        ),
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Deal the weights of `cycle` again and again to the sources in code point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_index(sources, "position", [asc_nulls_last("source")])
        weight = lit([float(weight) for weight in weights])[
            (col("position") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("position")

    return add_weights


def _source() -> Column:
    return col("source").cast("string")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate `target` word counts by weight, iteratively redistributing any excess over a source's cap."""
    word_cap = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = word_cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_words * share - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(word_cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _pivotal_sampling_step(state: Column, challenger: Column) -> Column:
    """Move mass between the undecided document (the pivot) and `challenger` until one is selected or rejected."""
    pivot = state["undecided"]
    mass = pivot["mass"] + challenger["mass"]
    max_pivot_mass = least(pivot["size"], mass)
    min_pivot_mass = mass - least(challenger["size"], mass)

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            array_append(state["chosen"], recipient["key"]).alias("chosen"),
            donor.withField("mass", mass - recipient["size"]).alias("undecided"),
        )
        donor_rejected = struct(
            state["chosen"].alias("chosen"),
            recipient.withField("mass", mass).alias("undecided"),
        )
        return when(mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    pivot_gains_mass = (
        challenger["draw"] * (max_pivot_mass - min_pivot_mass)
        < pivot["mass"] - min_pivot_mass
    )
    return when(pivot_gains_mass, transfer_mass(pivot, challenger)).otherwise(
        transfer_mass(challenger, pivot)
    )


def _round_fractions(
    candidates: DataFrame, num_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the keys that get one extra copy, using pivotal sampling in a tree reduction.

    Each tree node resolves all but one of its candidates and passes that one to its parent.
    """
    selected_by_level = []
    while True:
        salt = f"mix level {len(selected_by_level)}"
        candidate = struct(
            shuffle_key("key", f"{salt} order", seed).alias("turn"),
            "key",
            "size",
            "mass",
            uniform("key", f"{salt} draw", seed).alias("draw"),
        )
        nodes = candidates.groupBy("source", "node").agg(
            sort_array(collect_list(candidate)).alias("queue")
        )
        initial_state = struct(
            F.slice("queue.key", 1, 0).alias("chosen"),
            col("queue")[0].alias("undecided"),
        )
        outcome = aggregate(
            F.slice("queue", 2, F.size("queue")), initial_state, _pivotal_sampling_step
        )
        level = store(
            nodes.select("source", "node", outcome.alias("outcome")), "mix-level"
        )
        selected_by_level.append(level.select(explode("outcome.chosen").alias("key")))
        candidates = level.select(
            "source", floor(col("node") / fan_in).alias("node"), "outcome.undecided.*"
        )
        if num_leaves <= 1:
            selected_at_root = candidates.filter(2 * col("mass") >= col("size")).select(
                "key"
            )
            return reduce(DataFrame.unionByName, selected_by_level, selected_at_root)
        num_leaves = -(-num_leaves // fan_in)


@stored_as("mix-plan")
def plan_mix(
    documents: DataFrame,
    weigh: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 128,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `key`, `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, and `copies` per row.

    The targets sum to `share` of all words, subject to `max_copies`. Each source has one document still undecided
    at the root. It is rounded half up, so the source misses its target by at most half that document's size.
    Sampling depends only on the rows and `seed`, and each tree node holds about `fan_in` documents.

    A null source is treated as a separate source. A text without words gets no copies. Rows with the same id, text
    and source are all counted, and get the same number of copies.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    size = F.size(split_words(text_or_empty())).cast("long")
    doc_sizes = store(
        documents.select(
            row_key(_source()).alias("key"), _source(), size.alias("size")
        ),
        "document-sizes",
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(count("*") / fan_in).alias("leaves")
    )
    sources = _with_targets(
        store(weigh(sources), "sources"), share, max_copies
    ).withColumnRenamed("source", "name")

    def join_sources(df: DataFrame) -> DataFrame:
        return df.join(sources, col("source").eqNullSafe(col("name")))

    expected_copies = when(
        col("size") > 0, try_divide("target", "source_size")
    ).otherwise(0.0)
    candidates = join_sources(
        store(
            doc_sizes.groupBy("key", "source").agg(F.sum("size").alias("size")),
            "mix-entrants",
        )
    )
    candidates = candidates.withColumns(
        {
            "mass": (expected_copies - floor(expected_copies)) * col("size"),
            "node": pmod(shuffle_key("key", "mix leaf", seed), "leaves"),
        }
    )
    num_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    selected = _round_fractions(
        candidates.filter(col("mass") > 0), num_leaves, fan_in, seed
    ).withColumn("extra", lit(1))
    copies = floor(expected_copies) + coalesce("extra", lit(0))
    plan = join_sources(doc_sizes).join(selected, "key", "left")
    return plan.select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weigh: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated according to `plan_mix` and all columns unchanged."""
    plan = plan_mix(documents, weigh, share, max_copies, seed=seed)
    copy_counts = store(
        plan.filter(col("copies") > 0).select("key", "copies").distinct(), "mix-copies"
    )
    sampled = key_documents(documents, _source()).join(copy_counts, "key")
    return sampled.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )
