"""Feature screening by mutual information with the targets."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate, chain, compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from careledger.catalogue import allowed_features
from careledger.domain import MODELS, ModelSpec
from careledger.functions.derived import bucketize
from careledger.functions.draws import uniform
from careledger.functions.lists import explode_rows, alias_columns
from careledger.operators.distributions import (
    compute_decile_edges,
    compute_distributions,
    in_bins,
    compute_medians,
    unpivot_numeric_columns,
)
from careledger.runtime import run_in_parallel

MIN_DISTINCT_TO_BIN = 25

# String versions of other calendar features; screening them would add nothing.
_REDUNDANT_FEATURES = ("visit_month", "day_name")


def _shuffled_targets(frame: DataFrame) -> dict[str, Column]:
    """Return a random permutation of each target as an expression over `visit_id`.

    Each row gets a uniform random value, which is bucketized at quantiles that preserve the original class counts.
    Only the bucket boundaries are needed, which avoids a sort and a self-join.
    """
    random_value = uniform("visit_id", "noise floor")
    count_exprs = [
        array(*[count_if(col(spec.label) == name) for name in spec.classes])
        for spec in MODELS.values()
    ]
    row_count, *class_counts = frame.agg(F.count("*"), *count_exprs).first()
    quantiles = {
        key: [
            Fraction(start, max(row_count - 1, 1))
            for start in accumulate(counts[:-1])
            if start < row_count
        ]
        for key, counts in zip(MODELS, class_counts)
    }
    random_df = unpivot_numeric_columns(
        frame.select(random_value.alias("draw")), ["draw"]
    )
    distribution = compute_distributions(
        random_df, ["draw"], list(chain(*quantiles.values()))
    )["draw"]
    return {
        key: bucketize(
            random_value, list(map(distribution.quantile, quantiles[key])), spec.classes
        )
        for key, spec in MODELS.items()
    }


def _discretize_numeric_features(frame: DataFrame, features: list[str]) -> DataFrame:
    """Impute nulls in numeric features with the median, then bin high-cardinality features into deciles."""
    has_nulls = frame.agg(*[bool_or(isnull(name)) for name in features]).first()
    medians = compute_medians(frame, list(compress(features, has_nulls)))
    imputed_df = frame.withColumns(
        {name: coalesce(name, lit(median)) for name, median in medians.items()}
    )
    return in_bins(
        imputed_df, compute_decile_edges(imputed_df, features, MIN_DISTINCT_TO_BIN)
    )


def _n_log_n(count: Column) -> Column:
    return when(count > 0, count * log(count)).otherwise(0.0)


def _entropy(counts: list[Column]) -> Column:
    """Return the entropy of the class counts in nats, multiplied by their total."""
    return _n_log_n(sum(counts)) - sum(map(_n_log_n, counts))


def _information_stats(class_columns: list[str]) -> Column:
    """Aggregate a feature's per-level class counts into mutual information and target entropy."""
    class_totals = [F.sum(name) for name in class_columns]
    conditional_entropy = F.sum(_entropy([col(name) for name in class_columns]))
    information_gain = greatest(_entropy(class_totals) - conditional_entropy, lit(0.0))
    return struct(
        try_divide(information_gain, sum(class_totals)).alias("mutual"),
        try_divide(_entropy(class_totals), sum(class_totals)).alias("entropy"),
    )


def mutual_information(frame: DataFrame) -> DataFrame:
    """Compute the mutual information between each feature of a materialized feature frame and each target.

    Any finite sample shows some mutual information by chance, so each score comes with a noise floor: the same
    metric computed against a randomly permuted target.
    """
    allowed_by_model = {key: allowed_features(spec) for key, spec in MODELS.items()}
    candidates = {
        name for names in allowed_by_model.values() for name in names
    }.difference(_REDUNDANT_FEATURES)
    feature_fields = [field for field in frame.schema if field.name in candidates]
    numeric_columns = [
        field.name
        for field in feature_fields
        if isinstance(field.dataType, NumericType)
    ]
    permuted_targets, binned_df = run_in_parallel(
        frame.sparkSession,
        lambda: _shuffled_targets(frame),
        lambda: _discretize_numeric_features(frame, numeric_columns),
    )
    level_exprs = {
        field.name: col(field.name).cast("string") for field in feature_fields
    }

    def get_class_columns(spec: ModelSpec, kind: str) -> list[str]:
        return [f"{kind}_{spec.key}_{name}" for name in spec.classes]

    class_indicators = {
        column: target == name
        for spec in MODELS.values()
        for kind, target in (
            ("real", col(spec.label)),
            ("shuffled", permuted_targets[spec.key]),
        )
        for column, name in zip(get_class_columns(spec, kind), spec.classes)
    }
    stats_exprs = {
        f"{kind}_{spec.key}": _information_stats(get_class_columns(spec, kind))
        for spec in MODELS.values()
        for kind in ("real", "shuffled")
    }
    feature_stats_df = (
        binned_df.select(*alias_columns(class_indicators), *alias_columns(level_exprs))
        .unpivot(list(class_indicators), list(level_exprs), "feature", "level")
        .groupBy("feature", "level")
        .agg(*[count_if(name).alias(name) for name in class_indicators])
        .groupBy("feature")
        .agg(*alias_columns(stats_exprs))
    )

    def build_report_row(model_key: str) -> dict[str, object]:
        observed_stats = col(f"real_{model_key}")
        return {
            "model": model_key,
            "feature": col("feature"),
            "model_allowed": col("feature").isin(*allowed_by_model[model_key]),
            "mutual_info": F.round(observed_stats["mutual"], 5),
            "pct_of_entropy": F.round(
                try_divide(observed_stats["mutual"] * 100, observed_stats["entropy"]), 3
            ),
            "noise_floor": F.round(col(f"shuffled_{model_key}")["mutual"], 5),
        }

    return feature_stats_df.select(explode_rows(map(build_report_row, MODELS)))
