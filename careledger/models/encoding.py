"""Imputation, scaling and categorical encoding, fitted on the training set and then applied unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    stddev_pop,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from careledger.domain import ModelSpec
from careledger.functions.lists import lookup
from careledger.models.batches import BatchFunction, Encoder, to_lists
from careledger.operators.distributions import compute_medians, unpivot_numeric_columns
from careledger.runtime import checkpoint, collect_bounded, new_scratch_path

# Levels with fewer training rows share one code.
MIN_LEVEL_ROWS = 20
# Each frequent level is a model parameter, and the model is serialized to every task. Rare levels are not capped.
MAX_FREQUENT_LEVELS = 1_000_000

_RARE_LEVELS_SCHEMA = "feature string, level_value string"


@dataclass(frozen=True)
class NumericEncoder:
    """Imputes nulls and standardizes a numeric feature."""

    name: str
    fill: float
    center: float
    scale: float


@dataclass(frozen=True)
class CategoricalEncoder:
    """Indexes frequent levels from 0, followed by one code for all rare levels and one for unseen levels.

    Levels are ordered by descending frequency, and nulls are imputed with the most frequent level.
    """

    name: str
    frequent: list[str]
    has_rare: bool

    @property
    def size(self) -> int:
        return len(self.frequent) + 2

    @property
    def rare_column(self) -> str:
        return f"_rare_{self.name}"


@dataclass(frozen=True)
class Encoding:
    """Encodes a record as one value per feature: standardized numeric values first, then categorical codes.

    Rare levels are stored in the Parquet table at `rare_levels`.
    """

    numbers: list[NumericEncoder]
    levels: list[CategoricalEncoder]
    rare_levels: str

    @property
    def inputs(self) -> list[str]:
        return [encoder.name for encoder in self.numbers + self.levels]

    @property
    def level_sizes(self) -> list[int]:
        return [encoder.size for encoder in self.levels]

    @property
    def slots(self) -> list[tuple[str, int | None]]:
        """The feature name and level code of each `with_features` vector slot. Unseen levels have no indicator."""
        indicators = [
            (encoder.name, code)
            for encoder in self.levels
            for code in range(encoder.size - 1)
        ]
        return [(encoder.name, None) for encoder in self.numbers] + indicators

    @property
    def encoder(self) -> Encoder:
        """The vectorized encoder for batches from `input_table`.

        Tasks encode whole columns, because a single expression over all features is too large for JVM codegen.
        """
        return Encoder(
            [(encoder.fill, encoder.center, encoder.scale) for encoder in self.numbers],
            [encoder.frequent for encoder in self.levels],
            [index for index, encoder in enumerate(self.levels) if encoder.has_rare],
        )

    def _columns(self) -> list[Column]:
        return [
            *[col(encoder.name).cast("double") for encoder in self.numbers],
            *[col(encoder.name).cast("string") for encoder in self.levels],
            *[
                isnotnull(encoder.rare_column)
                for encoder in self.levels
                if encoder.has_rare
            ],
        ]

    def _with_rare(self, df: DataFrame) -> DataFrame:
        """Join rare levels to add each `rare_column`. Spark broadcasts a small table and shuffles otherwise."""
        rare_encoders = [encoder for encoder in self.levels if encoder.has_rare]
        rare_df = self._read_rare(df.sparkSession) if rare_encoders else None
        for encoder in rare_encoders:
            levels_df = rare_df.filter(col("feature") == encoder.name).select(
                col("level_value").alias(encoder.rare_column)
            )
            df = df.join(
                levels_df,
                col(encoder.name).cast("string") == col(encoder.rare_column),
                "left",
            )
        return df

    def input_table(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the input columns for `encoder`, followed by `extra_cols`."""
        input_cols = [
            column.alias(f"_input_{index}")
            for index, column in enumerate(self._columns())
        ]
        return self._with_rare(df).select(*input_cols, *extra_cols)

    def with_computed(
        self, df: DataFrame, output_col: str, batch_fn: BatchFunction
    ) -> DataFrame:
        """Apply `batch_fn` to the encoded features and add the result as an array column."""
        batch_encoder = self.encoder

        def evaluate(*columns: pa.Array) -> pa.Array:
            return to_lists(batch_fn(batch_encoder(columns)))

        result = arrow_udf(evaluate, ArrayType(DoubleType()))(*self._columns())
        return (
            self._with_rare(df)
            .withColumn(output_col, result)
            .drop(*[encoder.rare_column for encoder in self.levels])
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the encoded features as the array column `codes`."""
        return self.with_computed(df, "codes", lambda codes: codes)

    def positions_of(self, subset_encoding: Encoding) -> list[int]:
        """Return the index in `codes` of each feature in `subset_encoding`."""
        return [self.inputs.index(name) for name in subset_encoding.inputs]

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add `features`, a vector of numeric and one-hot encoded values. Its cost does not grow with cardinality."""
        vectors_df = with_feature_vector(
            self.with_codes(df), len(self.numbers), self.level_sizes
        )
        return vectors_df.select(*df.columns, "features")

    def restricted_to(
        self, numeric: Sequence[str], categorical: Sequence[str]
    ) -> Encoding:
        encoders = {encoder.name: encoder for encoder in self.numbers + self.levels}
        return replace(
            self,
            numbers=[encoders[name] for name in numeric],
            levels=[encoders[name] for name in categorical],
        )

    def kept_in(self, folder: str) -> Encoding:
        """Return a copy of this encoding that reads its rare levels from `folder`."""
        return replace(self, rare_levels=f"{folder}/rare_levels.parquet")

    def copied_to(self, spark: SparkSession, folder: str) -> Encoding:
        self._read_rare(spark).write.parquet(self.kept_in(folder).rare_levels)
        return self.kept_in(folder)

    def _read_rare(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_RARE_LEVELS_SCHEMA).parquet(self.rare_levels)

    @classmethod
    def from_document(cls, document: dict) -> Encoding:
        """Deserialize an encoding from the output of `dataclasses.asdict`."""
        numeric = [NumericEncoder(**params) for params in document["numbers"]]
        return cls(
            numeric,
            [CategoricalEncoder(**params) for params in document["levels"]],
            document["rare_levels"],
        )


def as_nominal(code: Column, name: str, cardinality: int) -> Column:
    """Attach nominal attribute metadata to a column, so that Spark ML skips the pass to infer its cardinality."""
    return code.alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    )


def with_feature_vector(
    df: DataFrame, num_numeric: int, level_sizes: Sequence[int]
) -> DataFrame:
    """Add `features`: the first `num_numeric` values of `codes`, then the rest one-hot encoded with `dropLast`."""
    codes = col("codes")
    numeric_vector = array_to_vector(
        F.slice(codes, 1, num_numeric) if level_sizes else codes
    )
    metadata = {"ml_attr": {"num_attrs": num_numeric}}
    if not level_sizes:
        return df.select("*", numeric_vector.alias("features", metadata=metadata))
    names = [f"code_{index}" for index in range(len(level_sizes))]
    indicator_cols = [f"{name}_indicators" for name in names]
    categorical_cols = [
        as_nominal(codes[num_numeric + i], names[i], size)
        for i, size in enumerate(level_sizes)
    ]
    unpacked_df = df.select(
        "*", numeric_vector.alias("numbers", metadata=metadata), *categorical_cols
    )
    stages = [
        OneHotEncoder(inputCols=names, outputCols=indicator_cols, dropLast=True),
        VectorAssembler(inputCols=["numbers", *indicator_cols], outputCol="features"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(unpacked_df)
        .transform(unpacked_df)
        .select(*df.columns, "features")
    )


def _compute_numeric_statistics(
    train_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    medians = compute_medians(train_df, columns)
    fill_value = lookup(col("column_name"), medians)
    imputed_value = coalesce("value", fill_value)
    return (
        unpivot_numeric_columns(train_df, columns)
        .groupBy("column_name")
        .agg(
            lit(None).cast("string").alias("level_value"),
            count("value").alias("train_rows"),
            fill_value.alias("fill_value"),
            avg(imputed_value).alias("center_value"),
            when(F.min("value") < F.max("value"), stddev_pop(imputed_value))
            .otherwise(1.0)
            .alias("scale_value"),
            lit(False).alias("is_rare"),
        )
        .withColumnRenamed("column_name", "feature")
    )


def compute_input_statistics(train_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return one row per numeric feature (median, post-imputation mean and stddev) and per categorical level."""
    categorical_df = train_df.select(
        *[col(name).cast("string") for name in spec.categorical]
    )
    levels_df = (
        categorical_df.unpivot([], list(spec.categorical), "feature", "level_value")
        .filter(isnotnull("level_value"))
        .groupBy("feature", "level_value")
        .agg(
            count("*").alias("train_rows"),
            (count("*") < MIN_LEVEL_ROWS).alias("is_rare"),
        )
    )
    return _compute_numeric_statistics(train_df, spec.numeric).unionByName(
        levels_df, allowMissingColumns=True
    )


def build_encoding(stats_df: DataFrame, spec: ModelSpec) -> Encoding:
    """Build an encoding from the materialized output of `compute_input_statistics`.

    Rare levels are written directly to Parquet. The driver only collects which features have them.
    """
    rare_df = stats_df.filter("is_rare")
    rare_levels_path = new_scratch_path(stats_df.sparkSession, "rare-levels")
    rare_df.select("feature", "level_value").write.parquet(rare_levels_path)
    summary_df = stats_df.filter("NOT is_rare").unionByName(
        rare_df.select("feature", "is_rare").distinct(), True
    )
    summary_rows = collect_bounded(
        summary_df, MAX_FREQUENT_LEVELS, "frequent category levels in the training rows"
    )
    features_with_rare = {row.feature for row in summary_rows if row.is_rare}
    numeric = []
    categorical = {
        name: CategoricalEncoder(name, [], name in features_with_rare)
        for name in spec.categorical
    }
    frequent_rows = (row for row in summary_rows if not row.is_rare)
    for row in sorted(
        frequent_rows, key=lambda row: (-row.train_rows, row.level_value or "")
    ):
        if row.feature in categorical:
            categorical[row.feature].frequent.append(row.level_value)
        else:
            numeric.append(
                NumericEncoder(
                    row.feature, row.fill_value, row.center_value, row.scale_value
                )
            )
    return Encoding(
        numeric, list(categorical.values()), rare_levels_path
    ).restricted_to(spec.numeric, spec.categorical)


def fit_encoding(train_df: DataFrame, spec: ModelSpec) -> Encoding:
    return build_encoding(checkpoint(compute_input_statistics(train_df, spec)), spec)
