"""Detect drift in model input distributions relative to a reference period.

The reference is a stored feature DataFrame (normally the test split); current data comes from
`extract_payload_inputs`. All features of both models are evaluated together, in one pass over each dataset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from careledger.domain import CLAIM_OUTCOME, MODELS
from careledger.functions.derived import bucketize
from careledger.functions.lists import explode_rows, lookup
from careledger.operators.distributions import (
    compute_decile_edges,
    in_bins,
    unpivot_numeric_columns,
)
from careledger.operators.ordered import with_running_totals
from careledger.runtime import checkpoint, create_literal_df

# Conventional thresholds for the population stability index (PSI).
PSI_MODERATE = 0.10
PSI_SIGNIFICANT = 0.25
# Added to every reference and current bucket count so that PSI stays finite when a bucket is empty.
PSI_SMOOTHING = 0.5

KS_SIGNIFICANCE = 0.05

_MIN_DISTINCT_TO_BIN = 11
_KS_SERIES_TERMS = 100
_SKETCH_POINTS = 100
_SKETCH_ACCURACY = 1000

# The claim model's inputs are a superset of the risk model's.
_NUMERIC = CLAIM_OUTCOME.numeric


def psi_band(psi: Column) -> Column:
    bands = bucketize(
        psi, (PSI_MODERATE, PSI_SIGNIFICANT), ("stable", "moderate", "significant")
    )
    return coalesce(bands, lit("unknown"))


def _model_features(numeric_only: bool) -> Column:
    features = {
        key: list(spec.numeric if numeric_only else spec.inputs)
        for key, spec in MODELS.items()
    }
    return lookup(col("model"), features)


def _unpivot_feature_buckets(
    inputs: DataFrame, cuts: Mapping[str, list[float]], keys: Sequence[str]
) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0; otherwise it would form a separate bucket.
    discrete_cols = {
        name: col(name).cast("double") + 0.0 for name in _NUMERIC if name not in cuts
    }
    binned_df = in_bins(inputs.withColumns(discrete_cols), cuts)
    features = list(CLAIM_OUTCOME.inputs)
    string_df = binned_df.select(
        *keys, *[col(name).cast("string") for name in features]
    )
    return string_df.unpivot(list(keys), features, "feature", "bucket").filter(
        isnotnull("bucket")
    )


def _psi_terms(reference_n: Column, current_n: Column) -> dict[str, Column]:
    """Return the additive terms of the PSI.

    With smoothed counts R and C and L = ln(C / R), PSI = sum(C L) / sum(C) - sum(R L) / sum(R).
    """
    reference = reference_n + PSI_SMOOTHING
    current = current_n + PSI_SMOOTHING
    log_ratio = log(current / reference)
    return {
        "r": reference,
        "c": current,
        "rl": reference * log_ratio,
        "cl": current * log_ratio,
    }


@dataclass(frozen=True)
class PsiReference:
    """Per-feature bucket edges and bucket counts for the reference period."""

    cuts: Mapping[str, list[float]]
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> PsiReference:
        """Build a reference, bucketing numeric features with over ten distinct values by decile, others by value."""
        cuts = compute_decile_edges(df, _NUMERIC, _MIN_DISTINCT_TO_BIN)
        # An edge between two values can leave a bucket empty. Seed zero counts so it is smoothed like any other.
        bins = [
            (name, str(index), 0)
            for name, edges in cuts.items()
            for index in range(len(edges) + 1)
        ]
        all_bins_df = create_literal_df(
            df.sparkSession, bins, "feature string, bucket string, n int"
        )
        buckets = (
            _unpivot_feature_buckets(df, cuts, ())
            .withColumn("n", lit(1))
            .unionByName(all_bins_df)
        )
        return cls(
            cuts,
            checkpoint(
                buckets.groupBy("feature", "bucket").agg(
                    F.sum("n").alias("reference_n")
                )
            ),
        )

    def bucket_counts(self, inputs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count rows per key, feature and bucket. Counts are additive, so they can be stored per period and merged."""
        return (
            _unpivot_feature_buckets(inputs, self.cuts, keys)
            .groupBy(*keys, "feature", "bucket")
            .agg(count("*").alias("n"))
        )

    def psi(self, bucket_counts: DataFrame, groups: DataFrame) -> DataFrame:
        """Compute per-feature PSI for each row of `groups`, whose columns are the keys and must include `model`.

        Each feature's terms are initialized as if all current counts were zero, then adjusted only for the
        buckets present in a group. This avoids a cross join between groups and reference buckets.
        """
        keys = groups.columns
        base_terms = _psi_terms(col("reference_n"), col("reference_n") * 0)
        terms = _psi_terms(coalesce("reference_n", lit(0)), col("n"))
        base_totals = self.counts.groupBy("feature").agg(
            F.sum("reference_n").alias("reference_n"),
            *[F.sum(term).alias(f"{name}_start") for name, term in base_terms.items()],
        )
        deltas = (
            bucket_counts.join(self.counts, ["feature", "bucket"], "left")
            .groupBy(*keys, "feature")
            .agg(
                F.sum("n").alias("current_n"),
                *[
                    F.sum(terms[name] - coalesce(base_terms[name], lit(0))).alias(name)
                    for name in terms
                ],
            )
        )
        totals = {name: col(f"{name}_start") + col(name) for name in terms}
        psi = F.abs(totals["cl"] / totals["c"] - totals["rl"] / totals["r"])
        return (
            groups.withColumn("feature", explode(_model_features(numeric_only=False)))
            .join(deltas, [*keys, "feature"], "left")
            .join(broadcast(base_totals), "feature", "left")
            .select(
                *keys,
                "feature",
                "reference_n",
                "current_n",
                psi.alias("psi"),
                psi_band(psi).alias("band"),
            )
            .fillna(0, ["reference_n", "current_n"])
        )


def _ks_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic Kolmogorov tail probability. Near zero, the series converges slowly to 1."""
    z = try_divide(distance * distance * n * m, n + m)

    def add_term(acc: Column, k: Column) -> Column:
        return acc + when(k % 2 == 1, 2).otherwise(-2) * exp(-2 * k * k * z)

    series = aggregate(sequence(lit(1), lit(_KS_SERIES_TERMS)), lit(0.0), add_term)
    return when(z < 0.01, 1.0).otherwise(F.round(series, 6))


def compute_ks_test(
    reference: DataFrame, inputs: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute the exact two-sample KS statistic and its p-value for every numeric feature of each model in `models`."""
    numeric_cols = [col(name).cast("double") for name in _NUMERIC]
    samples = ["reference", *MODELS]
    combined_df = reference.select(
        lit("reference").alias("side"), *numeric_cols
    ).unionByName(inputs.select(col("model").alias("side"), *numeric_cols))
    counts = (
        combined_df.unpivot("side", list(_NUMERIC), "feature", "value")
        .filter(isnotnull("value"))
        .groupBy("feature", "value")
        .agg(*[count_if(col("side") == sample).alias(sample) for sample in samples])
    )
    ecdf = {
        sample: try_divide(f"{sample}_running", f"{sample}_total") for sample in samples
    }
    per_feature = (
        with_running_totals(counts, ["feature"], ["value"], samples)
        .groupBy("feature")
        .agg(
            *[F.sum(sample).alias(f"{sample}_n") for sample in samples],
            *[
                F.max(F.abs(ecdf[key] - ecdf["reference"])).alias(f"{key}_distance")
                for key in MODELS
            ],
        )
    )
    per_model = explode_rows(
        {"model": key, "current_n": col(f"{key}_n"), "ks_stat": col(f"{key}_distance")}
        for key in MODELS
    )
    distances = per_feature.select("feature", "reference_n", per_model)
    return (
        models.withColumn("feature", explode(_model_features(numeric_only=True)))
        .join(broadcast(distances), ["model", "feature"], "left")
        .withColumn(
            "p_value", _ks_p_value(col("ks_stat"), col("reference_n"), col("current_n"))
        )
        .withColumn(
            "band",
            bucketize(col("p_value"), [KS_SIGNIFICANCE], ("significant", "stable")),
        )
        .fillna(0, ["reference_n", "current_n"])
    )


def _sketch_buckets(points: Sequence[float]) -> tuple[list[float], list[float]]:
    """Return bucket edges that isolate each sketch point, and the fraction of points below each edge."""
    edges = sorted(
        {
            -math.inf,
            math.inf,
            *points,
            *(math.nextafter(point, math.inf) for point in points),
        }
    )
    return edges, [
        sum(point < edge for point in points) / len(points) for edge in edges
    ]


def approximate_ks_distances(
    reference: DataFrame, inputs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance per group, to within 0.01. `keys` must include `model`.

    The reference is approximated by a sketch of 100 evenly spaced quantiles, whose CDF stays within that error
    bound. The distance to the sketch is exact, including ties, and requires only each group's counts at and
    between the sketch points.
    """
    percentiles = [(index + 0.5) / _SKETCH_POINTS for index in range(_SKETCH_POINTS)]
    by_feature = unpivot_numeric_columns(reference, _NUMERIC).groupBy("column_name")
    sketches = dict(
        by_feature.agg(
            percentile_approx("value", percentiles, _SKETCH_ACCURACY)
        ).collect()
    )
    buckets = {name: _sketch_buckets(sketches.get(name) or [0.0]) for name in _NUMERIC}
    reference_cdfs = create_literal_df(
        inputs.sparkSession,
        [(name, buckets[name][1]) for name, points in sketches.items() if points],
        "feature string, share_below array<double>",
    )

    counts = (
        in_bins(inputs, {name: edges[1:-1] for name, (edges, _) in buckets.items()})
        .unpivot(list(keys), list(_NUMERIC), "feature", "cell")
        .groupBy(*keys, "feature", "cell")
        .agg(count("cell").alias("n"))
    )

    bucket_window = Window.partitionBy(*keys, "feature").orderBy("cell")
    total_n = F.sum("n").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_n = F.sum("n").over(bucket_window)
    ecdf_cols = {
        "entering": try_divide(running_n - col("n"), total_n),
        "leaving": try_divide(running_n, total_n),
    }
    ref_cdf = col("share_below")
    bucket = col("cell")
    distance = greatest(
        F.abs(col("entering") - ref_cdf[bucket]),
        F.abs(col("leaving") - ref_cdf[bucket + 1]),
    )
    return (
        counts.withColumns(ecdf_cols)
        .join(broadcast(reference_cdfs), "feature", "left")
        .groupBy(*keys, "feature")
        .agg(F.sum("n").alias("current_n"), F.max(distance).alias("ks_estimate"))
        .filter(array_contains(_model_features(numeric_only=True), col("feature")))
    )
