"""Standardize numeric features using their mean and population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation, which gives different results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)


@dataclass(frozen=True)
class FeatureStats:
    """A feature's mean, standard deviation and range, all None if it was fitted on no rows."""

    mean: float | None
    std: float | None
    low: float | None
    high: float | None

    def standardize(self, value: Column) -> Column:
        """Center ``value`` and divide by the standard deviation, or by 1 if the feature is constant."""
        return (value - _double_literal(self.mean)) / (self.std or 1.0)


Scaler = Mapping[str, FeatureStats]


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one row per feature with its ``position``, ``rows``, `FeatureStats` and ``scale`` in a single pass."""

    def build_stats_struct(position: int, feature: str) -> Column:
        value = col(feature).cast("double")
        return struct(
            lit(feature).alias("feature"),
            lit(position).alias("position"),
            count(value).alias("rows"),
            avg(value).alias("mean"),
            stddev_pop(value).alias("std"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    summary = df.agg(
        array(*(build_stats_struct(*item) for item in enumerate(features))).alias(
            "features"
        )
    )
    # Summing a constant such as 0.1 accumulates floating-point error, which scaling must not amplify.
    is_constant = col("low") == col("high")
    return summary.select(inline("features")).withColumns(
        {
            "mean": when(is_constant, col("low")).otherwise(col("mean")),
            "std": when(is_constant, 0.0).otherwise(col("std")),
            "scale": when(is_constant, 1.0).otherwise(col("std")),
        }
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Compute the `FeatureStats` for each of ``features``."""
    stats_rows = describe_features(df, features).take(len(features))
    return {
        row.feature: FeatureStats(row.mean, row.std, row.low, row.high)
        for row in stats_rows
    }


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature in ``scaler`` with its standardized value."""
    return df.withColumns(
        {feature: stats.standardize(col(feature)) for feature, stats in scaler.items()}
    )


def compute_feature_drift(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each feature's mean shift in standard deviations, and count the rows outside its training range."""

    def build_drift_struct(feature: str, stats: FeatureStats) -> Column:
        value = col(feature).cast("double")
        return struct(
            lit(feature).alias("feature"),
            _double_literal(stats.mean).alias("train_mean"),
            _double_literal(stats.std).alias("train_std"),
            avg(value).alias("new_mean"),
            stats.standardize(avg(value)).alias("shift"),
            count_if(
                ~value.between(_double_literal(stats.low), _double_literal(stats.high))
            ).alias("outside_range"),
        )

    drift = df.agg(
        array(*(build_drift_struct(*item) for item in scaler.items())).alias("features")
    )
    return drift.select(inline("features"))


def _double_literal(number: float | None) -> Column:
    return lit(number).cast("double")
