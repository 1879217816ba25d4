"""Encode string labels as numeric codes and decode them.

A vocabulary is stored as a DataFrame, so it can be any size; it is broadcast only if its estimated size is
small. Labels are matched exactly and sorted by code point.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    raise_error,
    when,
)

from hazelot.operators.ranking import add_row_index
from hazelot.operators.tuning import apply_join_hint, estimate_row_bytes
from hazelot.session import materialize

VOCABULARY_SCHEMA = "feature string, label string, code bigint, rows bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Fitted ``codes`` in `VOCABULARY_SCHEMA`, with each feature's label count and estimated size in bytes."""

    codes: DataFrame
    sizes: dict[str, int]
    size_bytes: dict[str, int]

    def lookup(self, feature: str, label_alias: str, code_alias: str) -> DataFrame:
        """Return a feature's label-to-code lookup table with the given column aliases and a size-based join hint."""
        feature_df = self.codes.filter(col("feature") == feature)
        lookup_df = feature_df.select(
            col("label").alias(label_alias), col("code").alias(code_alias)
        )
        return apply_join_hint(lookup_df, self.size_bytes[feature])


def code_column(feature: str) -> str:
    """Return the name of the column that holds a feature's codes."""
    return f"{feature}_code"


def unpivot_labels(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into ``(feature, label)`` rows so that all can be processed in a single pass."""
    return df.unpivot(list(id_columns), list(features), "feature", "label")


def fit_vocabulary(df: DataFrame, features: Sequence[str]) -> Vocabulary:
    """Index each feature's distinct non-null labels from 0 in alphabetical order."""
    labels = (
        unpivot_labels(df, features)
        .filter(col("label").isNotNull())
        .withColumn("rows", lit(1))
    )
    return _fit(labels, features, [col("label")])


def fit_frequency_vocabulary(df: DataFrame, features: Sequence[str]) -> Vocabulary:
    """Index labels by descending frequency. An extra code with a null label represents null and unseen labels."""
    null_labels = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(features))), lit(None).cast("string"), lit(0)
    )
    labels = unpivot_labels(df, features).withColumn("rows", lit(1)).union(null_labels)
    return _fit(
        labels, features, [col("label").isNull(), col("rows").desc(), col("label")]
    )


def label_encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    handle_unseen: Literal["error", "null", "extra"] = "error",
) -> DataFrame:
    """Add a `code_column` for each feature of ``vocabulary``.

    Unseen labels fail the job ("error"), get a null code ("null"), or share the extra code with null labels ("extra").
    """
    for feature, size in vocabulary.sizes.items():
        label, code = col(feature), col("_code")
        error = raise_error(concat(lit(f"unseen {feature}: "), label))
        fallback = {
            "error": when(label.isNotNull(), error),
            "null": lit(None),
            "extra": lit(size),
        }[handle_unseen]
        joined_df = df.join(
            vocabulary.lookup(feature, "_label", "_code"),
            label == col("_label"),
            "left",
        )
        df = joined_df.select(
            *df.columns, coalesce(code, fallback).alias(code_column(feature))
        )
    return df


def label_decode(
    df: DataFrame, vocabulary: Vocabulary, features: Sequence[str]
) -> DataFrame:
    """Decode each feature's `code_column` into a new ``<feature>_name`` label column."""
    for feature in features:
        join_key = code_column(feature)
        df = df.join(
            vocabulary.lookup(feature, f"{feature}_name", join_key), join_key, "left"
        )
    return df


def has_unseen_label(features: Sequence[str]) -> Column:
    """Check whether a row has any unseen label. Assumes that unseen labels were encoded as null."""
    unseen_flags = (
        col(feature).isNotNull() & col(code_column(feature)).isNull()
        for feature in features
    )
    return greatest(lit(False), *unseen_flags)


def find_unseen_labels(
    df: DataFrame, known_df: DataFrame, features: Sequence[str], id_column: str
) -> DataFrame:
    """Return the ``(feature, label)`` pairs in ``df`` that are not in ``known_df``.

    Each includes its row count (``rows``), its fraction of ``df`` (``share``) and its minimum id (``first_id``).
    """
    counts_df = (
        unpivot_labels(df, features, [id_column])
        .filter(col("label").isNotNull())
        .groupBy("feature", "label")
        .agg(count("*").alias("rows"), F.min(id_column).alias("first_id"))
    )
    unseen_df = counts_df.join(
        known_df.select("feature", "label").distinct(), ["feature", "label"], "anti"
    )
    return unseen_df.withColumn("share", col("rows") / df.select(count("*")).scalar())


def _fit(
    labels: DataFrame, features: Sequence[str], order_by: list[Column]
) -> Vocabulary:
    counts_df = materialize(
        labels.groupBy("feature", "label").agg(F.sum("rows").alias("rows"))
    )
    stats = (
        counts_df.groupBy("feature")
        .agg(count("label"), F.sum(estimate_row_bytes(counts_df)))
        .take(len(features))
    )
    sizes = dict.fromkeys(features, 0)
    size_bytes = dict.fromkeys(features, 0)
    for feature, labels, label_bytes in stats:
        sizes[feature], size_bytes[feature] = labels, label_bytes
    codes_df = add_row_index(
        counts_df, ["feature"], order_by, "code", rows=max(sizes.values())
    )
    return Vocabulary(
        materialize(codes_df.select("feature", "label", "code", "rows")),
        sizes,
        size_bytes,
    )
