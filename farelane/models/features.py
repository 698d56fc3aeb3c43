"""Shared utilities for trip-level models: train/test splitting, feature encoding and scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dayofmonth,
    floor,
    lit,
    log2,
    sort_array,
)

from farelane.functions.columns import ColumnOrName
from farelane.functions.numbers import nan_to_null, or_zero
from farelane.functions.times import date_of
from farelane.workspace import materialize, create_small_dataframe


def split_by_day(
    trips: DataFrame, holdout_interval: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split trips into train and test sets, holding out days of the month divisible by ``holdout_interval``.

    Holding out whole days prevents a test day's weather and traffic from leaking into training.
    """
    is_holdout = dayofmonth(date_of("pickup_datetime")) % holdout_interval == 0
    return trips.where(~is_holdout), trips.where(is_holdout)


def log_bucket(value: ColumnOrName, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket of a positive number, or null for any other value."""
    return floor(log2(nan_to_null(value)) * buckets_per_doubling)


@dataclass(frozen=True)
class Features:
    """Linear model inputs: integer-coded categorical features, with one weight per code, and numeric features."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)

    def codes(self) -> list[Column]:
        """Return the categorical code columns, aliased by feature name, for use as grouping keys."""
        return [
            code.cast("bigint").alias(name) for name, code in self.categories.items()
        ]

    def fit(
        self, train_df: DataFrame, estimator: LinearRegression | LogisticRegression
    ) -> LinearModel:
        """Fit ``estimator`` on a materialized DataFrame with one column per feature, a ``label`` and a ``weight``.

        Each observed code gets its own one-hot index. Index 0 is for nulls and, at scoring time, unseen codes.
        """
        spark = train_df.sparkSession
        names = list(self.categories)
        seen_codes = (
            train_df.agg(*(sort_array(collect_set(name)).alias(name) for name in names))
            .first()
            .asDict()
        )
        for name, codes in seen_codes.items():
            index_df = create_small_dataframe(
                spark, {"slot": "int", name: "bigint"}, enumerate(codes, 1)
            )
            # OneHotEncoder needs at least two categories and drops the last, so declare an extra, unused one.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(codes) + 2}}
            train_df = (
                train_df.join(index_df, name, "left")
                .withColumn(name, or_zero("slot"))
                .drop("slot")
            )
            train_df = train_df.withMetadata(name, metadata)
        encoded_cols = [f"{name}_encoded" for name in names]
        encoder = OneHotEncoder(inputCols=names, outputCols=encoded_cols).fit(train_df)
        assembler = VectorAssembler(
            inputCols=[*encoded_cols, *self.numbers], outputCol="features"
        )
        assembled_df = assembler.transform(encoder.transform(train_df)).select(
            "features", "label", "weight"
        )
        model = estimator.fit(materialize(assembled_df, "training-cells"))

        weights = iter(model.coefficients.toArray().tolist())
        code_weights = {
            name: {code: next(weights) for code in (None, *codes)}
            for name, codes in seen_codes.items()
        }
        return LinearModel(
            self,
            model.intercept,
            code_weights,
            dict(zip(self.numbers, weights, strict=True)),
        )


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights for each categorical code and numeric feature. The None key covers null and unseen codes."""

    features: Features
    intercept: float
    code_weights: Mapping[str, Mapping[int | None, float]]
    slopes: Mapping[str, float]

    def with_score(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the linear predictor as ``output_col``, using lookup joins to avoid building a vector per row."""
        joined_df, score = trips, lit(self.intercept)
        for category, weights in self.code_weights.items():
            code = f"{category}_code"
            weight = f"{category}_weight"
            lookup_df = create_small_dataframe(
                trips.sparkSession, {code: "bigint", weight: "double"}, weights.items()
            )
            joined_df = joined_df.join(
                lookup_df, self.features.categories[category] == col(code), "left"
            )
            score += coalesce(weight, lit(weights[None]))
        score += sum(
            slope * self.features.numbers[feature]
            for feature, slope in self.slopes.items()
        )
        return joined_df.select(*trips.columns, score.alias(output_col))
